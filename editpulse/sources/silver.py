"""The silver table: the enriched edit stream stored as Parquet, partitioned by
the UTC date of the event time. Rows whose time did not parse are kept, in
the NULL-date partition, so the table is a complete record of the bronze layer."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from editpulse import schemas
from editpulse.functions.time import utc_date

SILVER = T.StructType(
    [
        T.StructField("rc_id", T.LongType()),
        T.StructField("event_id", T.StringType()),
        T.StructField("bronze_file", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("delta_bytes", T.IntegerType()),
        T.StructField("project", T.StringType()),
        T.StructField("page_title", T.StringType()),
        T.StructField("bot", T.BooleanType()),
        T.StructField("event_date", T.DateType()),
    ]
)

# Upper bound on rows per Parquet file written into one date partition.
ROWS_PER_FILE = 5_000_000


def with_event_date(enriched: DataFrame) -> DataFrame:
    return enriched.select(*schemas.ENRICHED_COLUMNS, utc_date(F.col("ts")).alias("event_date"))


def write_silver(enriched: DataFrame, path: str, mode: str = "append") -> None:
    """Appends enriched edits to the silver table at `path`.

    Rows are gathered by date first, a large date in several tasks and small
    dates together, so the number of files follows the data, not tasks x dates."""
    (
        with_event_date(enriched)
        .hint("rebalance", "event_date")
        .write.mode(mode)
        .option("maxRecordsPerFile", ROWS_PER_FILE)
        .partitionBy("event_date")
        .parquet(path)
    )


def read_silver(spark, path: str) -> DataFrame:
    """The silver table; a filter on event_date prunes partitions."""
    return spark.read.schema(SILVER).parquet(path).select(*schemas.SILVER_COLUMNS)
