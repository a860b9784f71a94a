"""Training-data preparation on Spark: de-duplication, filtering, tokens, packing, search."""
