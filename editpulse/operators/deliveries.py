"""Repeated deliveries: change events the feed sent more than once.

The analytics count every delivered row, so a repeat inflates every count it
falls in; this report shows how often that happens and across which files.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from editpulse.operators.enrich import read_change_events


def repeated_deliveries(change_events: DataFrame) -> DataFrame:
    """One row per event id (meta_id) delivered two or more times."""
    return (
        change_events.groupBy(F.col("meta_id").alias("event_id"))
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.count_distinct("bronze_file").alias("files"),
            F.min("bronze_file").alias("first_file"),
            F.max("bronze_file").alias("last_file"),
        )
        .where(F.col("deliveries") >= 2)
    )


def repeated_deliveries_query(spark, folder: str) -> DataFrame:
    return repeated_deliveries(read_change_events(spark, folder))


REPEATED_DELIVERIES_SQL = """
SELECT meta_id AS event_id, count(*) AS deliveries, count(DISTINCT bronze_file) AS files,
       min(bronze_file) AS first_file, max(bronze_file) AS last_file
FROM change_events GROUP BY meta_id HAVING count(*) >= 2
"""
