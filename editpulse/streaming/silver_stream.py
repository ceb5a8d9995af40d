"""Continuous append of enriched edits to the silver table.

No windows and no watermark: every bronze row, late or not, is appended once.
The Parquet sink's commit log makes the append exactly-once across restarts,
and the table stays partitioned by event date like the batch-written one.
"""

from pyspark.sql import DataFrame

from editpulse.sources.silver import with_event_date
from editpulse.streaming.gold_job import start_append


def start_silver_stream(edits: DataFrame, silver_path: str, checkpoint: str, available_now: bool = True):
    return start_append(with_event_date(edits), silver_path, checkpoint, available_now=available_now, partition_by=["event_date"])
