"""Structured Streaming jobs over the tabulator feed.

Each job reads the feed as a stream, keeps its state in Spark's state store
under a checkpoint on shared storage, and writes its tables with idempotent
per-batch writes, so a stop and restart at any point neither loses nor repeats
a record.  ``run_*`` helpers drive a query to the end of the available input
(``trigger(availableNow=True)``) and return the resulting table.
"""
