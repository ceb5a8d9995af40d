"""Hourly reports per project: what bots do, and how page sizes change.

Both help to read a spike: a bot run has few users and many edits, a clean-up
removes bytes, an import adds them. Rows without an event time fall in no hour.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from editpulse.operators.enrich import ENRICHED_EDITS_CTE, enrich, read_change_events

HOUR = "1 hour"


def bot_activity(edits: DataFrame, n: int = 3) -> DataFrame:
    """Edits (ts, project, user, bot) per hour and project, the share by bots, and
    the n busiest bot users, ties at the cut-off included."""
    hour = F.window("ts", HOUR)
    timed = edits.where(F.col("ts").isNotNull())
    # One row per user first, so a busy project is spread over its users.
    users = timed.groupBy(hour.alias("window"), "project", F.when(F.col("bot"), F.col("user")).alias("bot_user")).agg(
        F.count(F.lit(1)).alias("edits"), F.count_if("bot").alias("bot_edits")
    )
    bots = F.struct(F.col("bot_edits").alias("edits"), F.col("bot_user").alias("user"))
    totals = users.groupBy("window", "project").agg(
        F.sum("edits").alias("edits"),
        F.sum("bot_edits").alias("bot_edits"),
        F.sort_array(F.collect_list(F.when(F.col("bot_user").isNotNull(), bots)), asc=False).alias("bots"),
    )
    least = F.coalesce(F.get("bots", F.lit(n - 1))["edits"], F.lit(0))
    return totals.select(
        "window",
        "project",
        "edits",
        "bot_edits",
        (F.col("bot_edits") / F.col("edits")).alias("bots_share"),
        F.transform(
            F.filter("bots", lambda b: b["edits"] >= least), lambda b: F.struct(b["user"].alias("user"), b["edits"].alias("edits"))
        ).alias("busiest_bots"),
    )


def byte_delta_summary(edits: DataFrame) -> DataFrame:
    """Sum, extremes and exact quartiles of delta_bytes per hour and project."""
    share = lambda p: F.expr(f"percentile_disc({p}) WITHIN GROUP (ORDER BY delta_bytes)").cast("int")
    return (
        edits.where(F.col("ts").isNotNull())
        .groupBy(F.window("ts", HOUR).alias("window"), "project")
        .agg(
            F.count(F.lit(1)).alias("edits"),
            F.count("delta_bytes").alias("sized_edits"),
            F.sum("delta_bytes").alias("total_delta"),
            F.min("delta_bytes").alias("min_delta"),
            share(0.25).alias("p25_delta"),
            share(0.5).alias("median_delta"),
            share(0.75).alias("p75_delta"),
            F.max("delta_bytes").alias("max_delta"),
        )
    )


def bot_activity_query(spark, folder: str) -> DataFrame:
    return bot_activity(enrich(read_change_events(spark, folder), "user"))


def byte_delta_summary_query(spark, folder: str) -> DataFrame:
    return byte_delta_summary(enrich(read_change_events(spark, folder)))


BYTE_DELTA_SUMMARY_SQL = "WITH " + ENRICHED_EDITS_CTE.strip() + """
SELECT {'start': time_bucket(INTERVAL 1 HOUR, ts), 'end': time_bucket(INTERVAL 1 HOUR, ts) + INTERVAL 1 HOUR} AS "window",
       project, count(*) AS edits, count(delta_bytes) AS sized_edits, sum(delta_bytes)::BIGINT AS total_delta,
       min(delta_bytes) AS min_delta, quantile_disc(delta_bytes, 0.25) AS p25_delta,
       quantile_disc(delta_bytes, 0.5) AS median_delta, quantile_disc(delta_bytes, 0.75) AS p75_delta,
       max(delta_bytes) AS max_delta
FROM enriched WHERE ts IS NOT NULL GROUP BY ALL
"""
