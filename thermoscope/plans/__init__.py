"""Runnable jobs taking ``(spark, source_dir)``: history, live weather, logs, streams, the batch report."""
