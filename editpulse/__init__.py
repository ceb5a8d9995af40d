"""Edit-stream analytics on Spark.

A library of DataFrame -> DataFrame functions over a wiki recent-changes feed:
ingest of captured event-stream frames into bronze JSON lines, enrichment into
an edit stream, per-minute and sliding-window analytics written to gold Parquet
tables (in batch or under Structured Streaming), and the ranked views a
dashboard shows. Importing the package starts nothing.
"""

__all__ = ["schemas"]
