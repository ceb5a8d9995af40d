"""Small helpers the corpus jobs share: reading tables, saving results between
steps, and numbering sorted rows without gathering them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from editpulse.session import workspace

#: Words are runs of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def saved(df: DataFrame, label: str) -> DataFrame:
    """df written to the cluster's shared checkpoint folder and read back.

    What follows starts from files, so a lost executor costs only its own tasks
    and nothing before the write runs twice.
    """
    path = workspace(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_positions(df: DataFrame, order: list, name: str) -> DataFrame:
    """df with a column that numbers its rows 0, 1, 2, ... in the given order.

    Spark's global sort deals the rows out by range, so no task holds more than
    its share even if most rows have equal keys up to the last sort column. Only
    one count per partition reaches the driver.
    """
    mark, part, before = f"{name}_mark", f"{name}_part", f"{name}_before"
    sorted_rows = saved(df.orderBy(*order).withColumn(mark, F.monotonically_increasing_id()), name)
    # The id holds the partition in its upper 31 bits and the row's place in it below.
    partition = F.shiftright(mark, 33).cast("int")
    counts = sorted_rows.groupBy(partition.alias(part)).agg(F.count(F.lit(1)).alias("n")).collect()
    offsets, total = [], 0
    for row in sorted(counts):
        offsets.append((row[0], total))
        total += row[1]
    starts = df.sparkSession.createDataFrame(offsets, f"{part} int, {before} long")
    return (
        sorted_rows.withColumn(part, partition)
        .join(F.broadcast(starts), part)
        .withColumn(name, F.col(before) + F.col(mark).bitwiseAND((1 << 33) - 1))
        .drop(mark, part, before)
    )
