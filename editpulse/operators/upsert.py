"""Recompute a time range of the by_project gold table and merge it in.

The table is stored partitioned by the UTC date of the window start, so a
range rewrite touches only the dates the range overlaps. Within those dates,
rows outside the range are kept and rows inside it are replaced by the
recomputed ones (old rows without a recomputed match disappear). The new
contents of the touched dates are first written to a staging folder, cutting
the lineage that reads the table, then swapped in with dynamic partition
overwrite: all other dates are never read or rewritten.
"""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from editpulse import schemas
from editpulse.functions.time import utc_date
from editpulse.sources.gold import read_whole_gold

PARTITION = "window_date"


def _partitioned(by_project: DataFrame) -> DataFrame:
    return by_project.withColumn(PARTITION, utc_date(F.col("window.start")))


def write_by_project(by_project: DataFrame, path: str, mode: str = "error") -> None:
    """Writes by_project rows as a table partitioned by window date."""
    _partitioned(by_project).write.mode(mode).partitionBy(PARTITION).parquet(path)


def _table_schema() -> T.StructType:
    return T.StructType(schemas.BY_PROJECT.fields + [T.StructField(PARTITION, T.DateType())])


def read_by_project(spark: SparkSession, path: str) -> DataFrame:
    return read_whole_gold(spark, path, _table_schema()).select(*[f.name for f in schemas.BY_PROJECT.fields])


def _dates(r0: dt.datetime, r1: dt.datetime) -> list[dt.date]:
    last = (r1 - dt.timedelta(microseconds=1)).date()
    days = (last - r0.date()).days
    return [r0.date() + dt.timedelta(days=i) for i in range(days + 1)]


def replace_window_range(
    spark: SparkSession, path: str, recomputed: DataFrame, r0: dt.datetime, r1: dt.datetime, staging: str
) -> DataFrame:
    """Merges `recomputed` by_project rows over the table at `path` for windows
    starting in [r0, r1) (UTC); returns the merged table. An unreadable file in a
    touched date raises an error before anything is overwritten."""
    r0 = r0.astimezone(dt.timezone.utc)
    r1 = r1.astimezone(dt.timezone.utc)
    dates = _dates(r0, r1)
    start = F.col("window.start")
    lo, hi = F.lit(r0).cast("timestamp"), F.lit(r1).cast("timestamp")
    in_range = (start >= lo) & (start < hi)
    old = read_whole_gold(spark, path, _table_schema()).where(F.col(PARTITION).isin(dates))
    kept = old.where(~in_range).drop(PARTITION)
    fresh = recomputed.where(in_range).select(*[f.name for f in schemas.BY_PROJECT.fields])
    write_by_project(kept.unionByName(fresh), staging)
    staged = read_whole_gold(spark, staging, _table_schema())
    (
        staged.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(PARTITION)
        .parquet(path)
    )
    # A touched date left with no rows at all is not rewritten by a dynamic
    # overwrite; replace its partition with an empty one. The dates are bounded
    # by the length of the range.
    filled = {r[0] for r in staged.select(PARTITION).distinct().collect()}
    for day in dates:
        if day not in filled:
            empty = spark.createDataFrame([], schemas.BY_PROJECT)
            empty.write.mode("overwrite").parquet(f"{path}/{PARTITION}={day.isoformat()}")
    return read_by_project(spark, path)
