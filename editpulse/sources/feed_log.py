"""Recorded event-stream logs: the raw text a feed connection delivers.

Frames are separated by a blank line, so the text source splits records at
"\\n\\n" (or "\\r\\n\\r\\n" for logs captured with CRLF line ends); each record
is one frame block, ready for operators.ingest.frame_scan. frame_seq follows
the order of file names and the position within the file (increasing, not
contiguous), which is the capture order of logs named by time.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_feed_log(spark: SparkSession, path: str, crlf: bool = False) -> DataFrame:
    """(frame_seq, capture, block) for every frame of the logs under `path`."""
    separator = "\r\n\r\n" if crlf else "\n\n"
    blocks = spark.read.option("lineSep", separator).text(path)
    found = blocks.where(F.trim(F.col("value")) != "").select(
        F.col("_metadata.file_name").alias("capture"),
        F.regexp_replace(F.col("value"), "^\r?\n", "").alias("block"),
        F.col("_metadata.file_block_start").alias("_part"),
        F.monotonically_increasing_id().alias("_place"),
    )
    # Spark reads larger files first, so the order is set by name, part of the file and place in it.
    return found.orderBy("capture", "_part", "_place").select(
        F.monotonically_increasing_id().alias("frame_seq"), "capture", "block"
    )
