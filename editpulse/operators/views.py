"""Dashboard views over the gold tables: the activity matrix and table sizes."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from editpulse.operators.activity import PROJECT_ACTIVITY_SQL, project_activity
from editpulse.functions.time import utc_wall_clock
from editpulse.operators.ranking import with_window_start
from editpulse.operators.sliding import (
    CROSS_PROJECT_PAGES_SQL,
    PAGE_ACTIVITY_SQL,
    SPIKES_SQL,
    analytic_edits,
    cross_project_pages,
    page_activity,
    spikes,
)
from editpulse.session import stored

# Windows shown on the activity chart.
CHART_WINDOWS = 60


def project_timeline(by_project: DataFrame, windows: int = CHART_WINDOWS) -> DataFrame:
    """Edits per project for the latest `windows` window starts that have data,
    zero-filled, in long form (window_start, project, edits).

    The set of starts is bounded by `windows` rows, so it is broadcast and
    crossed with the distinct projects of the whole history; minutes with no
    rows are not filled in. The counts are joined onto that frame.
    """
    rows = with_window_start(by_project.where(F.col("project").isNotNull())).select("window_start", "project", "edits")
    latest = rows.select("window_start").distinct().orderBy(F.col("window_start").desc()).limit(windows)
    projects = rows.select("project").distinct()
    frame = projects.crossJoin(F.broadcast(latest))
    counts = rows.join(F.broadcast(latest), "window_start").groupBy("window_start", "project").agg(F.sum("edits").alias("edits"))
    return (
        frame.join(counts, ["window_start", "project"], "left")
        .select("window_start", "project", F.coalesce(F.col("edits"), F.lit(0)).cast("long").alias("edits"))
    )


def project_pivot(by_project: DataFrame, projects: list[str] | None = None) -> DataFrame:
    """The time x project matrix: one row per window start with data, one column
    per project (NULL projects dropped), empty cells 0.

    Pass `projects` when the column list is known; otherwise Spark runs one
    small distinct job to find it (bounded by the number of sites).
    """
    rows = with_window_start(by_project.where(F.col("project").isNotNull()))
    return rows.groupBy("window_start").pivot("project", projects).agg(F.sum("edits")).na.fill(0)


def chart_matrix(by_project: DataFrame, windows: int = CHART_WINDOWS, projects: list[str] | None = None) -> DataFrame:
    """The activity chart: the pivoted matrix for the latest `windows` window
    starts that have data, oldest first. The latest starts come from a
    TakeOrderedAndProject over the distinct starts (bounded by `windows`), and
    only their rows are pivoted."""
    rows = with_window_start(by_project.where(F.col("project").isNotNull()))
    latest = rows.select("window_start").distinct().orderBy(F.col("window_start").desc()).limit(windows)
    recent = by_project.join(F.broadcast(latest.withColumn("_start", F.col("window_start"))), utc_wall_clock(F.col("window.start")) == F.col("_start"))
    return project_pivot(recent.drop("window_start", "_start"), projects).orderBy("window_start")


def gold_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per gold table with its number of rows, before any display limit."""
    counts = [df.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("table_name"), "n_rows") for name, df in tables.items()]
    return reduce(DataFrame.unionByName, counts)


def gold_tables(edits: DataFrame) -> dict[str, DataFrame]:
    """The four gold tables of an edit stream, in batch."""
    return {
        "by_project": project_activity(edits, exact=False),
        "top_pages": page_activity(edits),
        "spikes_v2": spikes(edits),
        "crosslang_v2": cross_project_pages(edits),
    }


def project_timeline_query(spark, folder: str) -> DataFrame:
    return project_timeline(project_activity(analytic_edits(spark, folder)))


def project_pivot_query(spark, folder: str) -> DataFrame:
    return project_pivot(project_activity(analytic_edits(spark, folder)))


def gold_row_counts_query(spark, folder: str) -> DataFrame:
    """Sizes of the four gold tables, all computed from one stored copy of the enriched edits."""
    edits = stored(analytic_edits(spark, folder), "analytic-edits")
    return gold_row_counts(
        {
            "by_project": project_activity(edits),
            "top_pages": page_activity(edits),
            "spikes_v2": spikes(edits),
            "crosslang_v2": cross_project_pages(edits),
        }
    )


# ---------------------------------------------------------------------------
# DuckDB statements of the same results, used by the tests.

PROJECT_TIMELINE_SQL = f"""
WITH activity AS ({PROJECT_ACTIVITY_SQL}),
rows AS (
  SELECT CAST("window".start AT TIME ZONE 'UTC' AS TIMESTAMP) AS window_start, project, edits
  FROM activity WHERE project IS NOT NULL
),
latest AS (SELECT DISTINCT window_start FROM rows ORDER BY window_start DESC LIMIT 60),
projects AS (SELECT DISTINCT project FROM rows)
SELECT l.window_start, p.project, CAST(coalesce(sum(r.edits), 0) AS BIGINT) AS edits
FROM latest l CROSS JOIN projects p
LEFT JOIN rows r ON r.window_start = l.window_start AND r.project = p.project
GROUP BY l.window_start, p.project
"""

GOLD_ROW_COUNTS_SQL = f"""
SELECT 'by_project' AS table_name, CAST(count(*) AS BIGINT) AS n_rows FROM ({PROJECT_ACTIVITY_SQL})
UNION ALL SELECT 'top_pages', count(*) FROM ({PAGE_ACTIVITY_SQL})
UNION ALL SELECT 'spikes_v2', count(*) FROM ({SPIKES_SQL})
UNION ALL SELECT 'crosslang_v2', count(*) FROM ({CROSS_PROJECT_PAGES_SQL})
"""
