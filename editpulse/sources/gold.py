"""Gold tables: Parquet folders written by the batch backfill or the streaming
job, and read back by the dashboard views.

Reads always pass the gold schema, so no file footers are sampled to infer
one, parts that lack a column give NULL in it, and an empty table still has
its columns. A folder written by a streaming sink is read through the sink's
commit log (`_spark_metadata`) when the folder itself is given, so part files
of a failed or uncommitted batch are never counted.
"""

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from editpulse import schemas


def write_gold(df: DataFrame, path: str, mode: str = "append") -> None:
    df.write.mode(mode).parquet(path)


def empty(spark: SparkSession, schema) -> DataFrame:
    return spark.createDataFrame([], schema)


def is_missing_path(err: AnalysisException) -> bool:
    return "PATH_NOT_FOUND" in str(err)


def read_whole_gold(spark: SparkSession, path: str, schema=schemas.BY_PROJECT) -> DataFrame:
    """A gold folder in which every row must be present: an unreadable or missing file is an error."""
    return (
        spark.read.schema(schema)
        .option("ignoreCorruptFiles", "false")
        .option("ignoreMissingFiles", "false")
        .parquet(path)
    )


def read_gold(spark: SparkSession, path: str, schema=schemas.BY_PROJECT) -> DataFrame:
    """A gold folder as the dashboard reads it: it may be missing, empty, or hold unreadable files.

    Unreadable files (zero-length, not Parquet, removed while listing) are
    skipped; a missing folder gives zero rows with the gold columns.
    """
    try:
        return (
            spark.read.schema(schema)
            .option("ignoreCorruptFiles", "true")
            .option("ignoreMissingFiles", "true")
            .parquet(path)
        )
    except AnalysisException as err:
        if is_missing_path(err):
            return empty(spark, schema)
        raise


def union_by_name(parts: list[DataFrame], schema=None) -> DataFrame:
    """Stacks gold parts, matching columns by name and keeping every row;
    columns a part lacks are NULL. With `schema`, columns come in its order."""
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    if schema is not None:
        stacked = stacked.select([f.name for f in schema.fields])
    return stacked


def read_gold_parts(spark: SparkSession, paths: list[str], schema=schemas.BY_PROJECT) -> DataFrame:
    """Several gold folders whose files may differ in columns and column order,
    read as one table by name."""
    return union_by_name([read_gold(spark, p, schema) for p in paths], schema)
