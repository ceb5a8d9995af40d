"""What stands behind a spike: its busiest pages and users, and the share of bots."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from editpulse.operators.enrich import enrich, read_change_events
from editpulse.operators.sliding import SHORT, spikes


def spike_causes(edits: DataFrame, found: DataFrame, size: str = SHORT) -> DataFrame:
    """One row per spike in found (window, project, edits_1m), from edits with ts, project, page_title, user and bot.

    All pages (users) that share the highest count are listed; the list is empty
    if the spike's edits name none.
    """
    keys = ["window", "project", "edits_1m"]
    part = lambda kind, value: F.struct(F.lit(kind).alias("kind"), value.cast("string").alias("value"))
    parts = F.array(part("all", F.lit(None)), part("page", F.col("page_title")), part("user", F.col("user")))
    behind = edits.where(F.col("ts").isNotNull()).withColumn("window", F.window("ts", size))
    # Counted by page and by user before anything is gathered per spike.
    counts = (
        behind.join(found.select(*keys), ["window", "project"])
        .select(*keys, "bot", F.inline(parts))
        .where("kind = 'all' OR value IS NOT NULL")
        .groupBy(*keys, "kind", "value")
        .agg(F.count(F.lit(1)).alias("n"), F.count_if("bot").alias("bots"))
    )
    totals = counts.groupBy(*keys, "kind").agg(
        F.count("value").alias("values"), F.max("n").alias("n"), F.sum("bots").alias("bots")
    )
    # Only names that share the highest count are gathered.
    most = totals.select(*keys, "kind", F.col("n").alias("most"))
    names = counts.join(most, [*keys, "kind"]).where("n = most").groupBy(*keys, "kind").agg(F.collect_list("value").alias("names"))
    found = totals.join(names, [*keys, "kind"])
    of = lambda kind, value: F.max(F.when(F.col("kind") == kind, F.col(value)))
    count = lambda kind, value: F.coalesce(of(kind, value), F.lit(0))
    listed = lambda kind: F.coalesce(F.max_by("names", F.when(F.col("kind") == kind, F.lit(1))), F.array().cast("array<string>"))
    return found.groupBy(*keys).agg(
        of("all", "bots").alias("bot_edits"),
        count("page", "values").alias("pages"),
        count("user", "values").alias("users"),
        listed("page").alias("top_pages"),
        count("page", "n").alias("top_page_edits"),
        listed("user").alias("top_users"),
        count("user", "n").alias("top_user_edits"),
    )


def spike_causes_query(spark, folder: str) -> DataFrame:
    edits = enrich(read_change_events(spark, folder), "user")
    return spike_causes(edits, spikes(edits))
