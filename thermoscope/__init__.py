"""Climate and weather analytics on Spark: history scoring, warming trends, live scoring, log analytics."""
