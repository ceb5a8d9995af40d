"""Passes each change event on once as it streams in, so that repeated deliveries don't inflate live counts.

The state holds the events of the watermark's span only. An event that the
watermark has passed is forgotten, and a delivery as old as that is left out.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from editpulse.streaming.gold_job import WATERMARK_DELAY, restore, start_append, watermarked, with_state_settings


def first_deliveries(edits: DataFrame) -> DataFrame:
    """One delivery of each event_id and ts per micro-batch, that in the smallest bronze_file."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        if held:
            rows = pa.Table.from_batches(held).sort_by("bronze_file")
            place = rows.select(["event_id", "ts"]).append_column("place", pa.array(range(len(rows)), pa.int64()))
            first = place.group_by(["event_id", "ts"]).aggregate([("place", "min")])
            yield from rows.take(first["place_min"]).to_batches()

    return edits.repartition("event_id", "ts").mapInArrow(run, edits.schema)


def unique_edits(edits: DataFrame) -> DataFrame:
    """The first delivery of each event_id and ts within the watermark delay; edits without ts are left out."""
    timed = edits.where("ts IS NOT NULL")
    if "clock" in edits.columns:
        mark = F.col("clock") - F.expr(f"INTERVAL '{WATERMARK_DELAY}'")
        timed = timed.where(mark.isNull() | (F.col("ts") > mark)).drop("clock")
    return watermarked(first_deliveries(timed)).dropDuplicates(["event_id", "ts"])


def start_unique_stream(
    edits: DataFrame, path: str, checkpoint: str, available_now: bool = True, state_partitions: int | None = None, rocksdb: bool = False
):
    """Appends the unique edits to the table at path, resuming from the checkpoint after a stop."""
    spark = edits.sparkSession
    old = with_state_settings(spark, state_partitions, rocksdb)
    try:
        return start_append(unique_edits(edits), path, checkpoint, available_now=available_now)
    finally:
        restore(spark, old)
