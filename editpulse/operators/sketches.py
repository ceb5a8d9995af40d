"""Reports from summaries of bounded size: distinct pages over any period, and the most edited pages.

The summaries are built in each task and merged after the shuffle, so neither
needs a set or a count for every page of a project.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from editpulse.operators.enrich import analytic_edits
from editpulse.session import stored

#: Logarithm of a sketch's size; the estimate's standard error is about 1.6%.
SKETCH_SIZE = 12
#: Pages that a frequent-page summary tracks; its counts are off by less than a thousandth of all edits.
TRACKED_PAGES = 8192


def minute_summaries(edits: DataFrame, size: str = "1 minute") -> DataFrame:
    """(window, project, edits, bot_edits, pages), pages being a mergeable sketch of the titles edited."""
    return edits.where("ts IS NOT NULL").groupBy(F.window("ts", size).alias("window"), "project").agg(
        F.count(F.lit(1)).alias("edits"), F.count_if("bot").alias("bot_edits"), F.hll_sketch_agg("page_title", SKETCH_SIZE).alias("pages")
    )


def roll_up(summaries: DataFrame, size: str) -> DataFrame:
    """Edits, estimated distinct pages and bot share per project for longer windows, from the summaries alone.

    A title edited in many minutes counts once. size must be a whole multiple of
    the summaries' windows.
    """
    return summaries.groupBy(F.window("window.start", size).alias("window"), "project").agg(
        F.sum("edits").alias("edits"),
        F.hll_sketch_estimate(F.hll_union_agg("pages")).alias("unique_pages"),
        (F.sum("bot_edits") / F.sum("edits")).alias("bots_share"),
    )


def frequent_pages(edits: DataFrame, share: float = 0.01) -> DataFrame:
    """Pages with at least the given share of their project's edits, and their estimated counts.

    Pages with three quarters of the share or more appear; the summary's error is
    far smaller than the rest. Edits without a title count in project_edits.
    """
    enough = 0.75 * share
    top = F.expr(f"approx_top_k(page_title, {int(1 / enough) + 2}, {TRACKED_PAGES})")
    found = edits.groupBy("project").agg(F.count(F.lit(1)).alias("project_edits"), top.alias("top"))
    return (
        found.select("project", "project_edits", F.inline("top"))
        .where((F.col("item").isNotNull()) & (F.col("count") >= enough * F.col("project_edits")))
        .select("project", F.col("item").alias("page_title"), F.col("count").alias("edits"), "project_edits")
    )


def project_activity_rollup_query(spark, folder: str) -> DataFrame:
    """Hours and days, both from one stored table of minutes."""
    minutes = stored(minute_summaries(analytic_edits(spark, folder)), "minute-summaries")
    return roll_up(minutes, "1 hour").unionByName(roll_up(minutes, "1 day"))


def frequent_pages_query(spark, folder: str) -> DataFrame:
    return frequent_pages(analytic_edits(spark, folder))
