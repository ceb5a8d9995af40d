"""The bronze folder read as a stream of files.

Spark's file source picks up new files in modification-time order, which for
the feed client's bronze files (named and written in arrival order) is their
name order. `files_per_batch` bounds each micro-batch. Bronze is laid out
flat (`layout="flat"`, the file name is the bronze file), with one folder per
bronze file (`layout="by_file"`, folders named bronze_file=<name>), or packed
(`layout="packed"`, see replay.py; the records name their bronze file).
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from editpulse import schemas
from editpulse.operators.enrich import enrich_bronze
from editpulse.sources.bronze import parse_bronze

PACKED_BRONZE = T.StructType([*schemas.FULL_BRONZE.fields, T.StructField("bronze_file", T.StringType())])


def read_bronze_text_stream(spark: SparkSession, path: str, files_per_batch: int = 1, layout: str = "flat") -> DataFrame:
    """(value, bronze_file) for every line of every new bronze file; only value if packed."""
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch).format("text")
    if layout == "by_file":
        return reader.schema("value STRING, bronze_file STRING").load(path)
    if layout == "flat":
        return reader.load(path).select("value", F.col("_metadata.file_name").alias("bronze_file"))
    if layout == "packed":
        return reader.load(path)
    raise ValueError(f"unknown bronze layout {layout!r}")


def edit_stream(spark: SparkSession, path: str, files_per_batch: int = 1, layout: str = "flat") -> DataFrame:
    """The enriched edit stream from bronze files: the fixed bronze fields plus the
    feed's ids (rc_id, event_id), parsed line by line, then enriched with ts,
    delta_bytes, project and page_title. Rows keep their bronze_file."""
    lines = read_bronze_text_stream(spark, path, files_per_batch, layout)
    records = parse_bronze(lines, schema=PACKED_BRONZE if layout == "packed" else schemas.FULL_BRONZE).drop("_is_object")
    return enrich_bronze(records).select(
        F.col("id").alias("rc_id"),
        F.col("meta.id").alias("event_id"),
        "bronze_file",
        "ts",
        "delta_bytes",
        "project",
        "page_title",
        "bot",
    )
