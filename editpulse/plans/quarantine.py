"""Loading bronze lines into silver, with unusable lines set aside.

A line that is no JSON object, or has no readable event time, counts in no gold
table. It goes to a table of its own as it came, to be mended and loaded again.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from editpulse import schemas
from editpulse.operators.enrich import enrich_bronze
from editpulse.session import checkpoint_root, workspace
from editpulse.sources.bronze import parse_bronze
from editpulse.sources.bronze_queries import read_bronze_lines
from editpulse.sources.silver import write_silver

QUARANTINED = "file_name string, line_no int, reason string, value string"


def load_or_quarantine(lines: DataFrame, silver_path: str, quarantine_path: str) -> None:
    """Appends each non-blank line (file_name, line_no, value) to one of the two tables.

    The judged lines are checkpointed, so both writes share one parse.
    """
    checkpoint_root(lines.sparkSession)
    parsed = parse_bronze(lines.withColumn("line", F.col("value")), "line", schemas.FULL_BRONZE)
    reason = F.when(~F.col("_is_object"), "malformed").when(F.col("ts").isNull(), "bad_time")
    judged = (
        enrich_bronze(parsed)
        .withColumn("reason", reason)
        .select(
            "line_no",
            "reason",
            F.when(F.col("reason").isNotNull(), F.col("value")).alias("value"),
            F.col("id").alias("rc_id"),
            F.col("meta.id").alias("event_id"),
            F.col("file_name").alias("bronze_file"),
            "ts",
            "delta_bytes",
            "project",
            "page_title",
            "bot",
        )
        .checkpoint()
    )
    write_silver(judged.where("reason IS NULL"), silver_path)
    aside = judged.where("reason IS NOT NULL")
    aside.select(F.col("bronze_file").alias("file_name"), "line_no", "reason", "value").write.mode("append").parquet(quarantine_path)


def bronze_quarantine_query(spark, folder: str) -> DataFrame:
    """The lines set aside while the others go to a new silver table."""
    aside = workspace(spark, "quarantine")
    load_or_quarantine(read_bronze_lines(spark, folder), workspace(spark, "silver"), aside)
    return spark.read.schema(QUARANTINED).parquet(aside)
