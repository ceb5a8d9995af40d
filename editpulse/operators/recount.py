"""Streamed per-minute counts against a full recount: what late data left out."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def late_data_audit(recount: DataFrame, streamed: DataFrame, watermark: Column) -> DataFrame:
    """The minutes and projects whose streamed count differs from the recount, both in by_project's columns.

    pending: the window ends after the last watermark, so the stream has yet to
    write it; otherwise its missing edits came too late.
    """
    written = F.coalesce("s.edits", F.lit(0))
    same = (F.col("r.window") == F.col("s.window")) & F.col("r.project").eqNullSafe(F.col("s.project"))
    return (
        recount.alias("r")
        .join(streamed.alias("s"), same, "left")
        .where(F.col("r.edits") != written)
        .select(
            "r.window",
            "r.project",
            "r.edits",
            written.alias("edits_streamed"),
            (F.col("r.edits") - written).alias("edits_missing"),
            (F.col("r.window.end") > watermark).alias("pending"),
        )
    )
