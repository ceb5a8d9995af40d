"""Edit sessions per page: runs of edits with no long pause between them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from editpulse.operators.enrich import enrich, read_change_events

GAP = "10 minutes"


def page_edit_sessions(edits: DataFrame, gap: str = GAP) -> DataFrame:
    """One row per session of a page (project, page_title) from edits with ts and user.

    An edit at most `gap` after the one before it, exactly gap included, belongs
    to the same session; the window ends gap after the last edit.
    """
    timed = edits.where(F.col("ts").isNotNull())
    return (
        timed.groupBy(F.session_window("ts", gap).alias("window"), "project", "page_title")
        .agg(F.count(F.lit(1)).alias("edits"), F.size(F.collect_set("user")).cast("long").alias("users"))
        .select("window", "project", "page_title", "edits", "users")
    )


def page_edit_sessions_query(spark, folder: str) -> DataFrame:
    return page_edit_sessions(enrich(read_change_events(spark, folder), "user"))
