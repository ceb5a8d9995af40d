"""Rankings over gold tables: per-window top pages and the dashboard's top-N lists."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from editpulse.operators.enrich import ENRICHED_EDITS_CTE
from editpulse.operators.sliding import MINUTE_US, sliding_windows_cte, spikes_sql, cross_project_pages, page_activity, spikes, analytic_edits
from editpulse.operators.activity import window_struct_sql
from editpulse.functions.time import utc_wall_clock

# Rows per dashboard table: default and allowed range.
DEFAULT_ROWS = 30
MIN_ROWS, MAX_ROWS = 10, 200


def rank_within(rows: DataFrame, group: str, score: str, n: int) -> DataFrame:
    """Rows whose rank in their `group` is at most n, with rank = 1 + the number
    of rows of the group with a higher `score` (ties share a rank, and every row
    tied at the cut-off is kept).

    A group is never gathered whole: a score histogram per group is aggregated
    (partially, map-side), ranks are computed over that histogram, whose size
    per group is the number of distinct scores, and the rows are then joined back
    to the (group, score) pairs that make the cut. At run time adaptive
    execution broadcasts the cut table when its measured size allows, and
    splits skewed join partitions otherwise.
    """
    histogram = rows.groupBy(group, score).agg(F.count(F.lit(1)).alias("_at"))
    higher = Window.partitionBy(group).orderBy(F.col(score).desc()).rowsBetween(Window.unboundedPreceding, -1)
    cut = (
        histogram.withColumn("rank", (F.lit(1) + F.coalesce(F.sum("_at").over(higher), F.lit(0))).cast("int"))
        .where(F.col("rank") <= n)
        .drop("_at")
    )
    return rows.join(cut, [group, score])


def top_pages_per_window(pages: DataFrame, n: int = DEFAULT_ROWS) -> DataFrame:
    """The `n` most edited pages of each sliding window, ties at the cut kept."""
    return rank_within(pages, "window", "edits", n).select("window", "project", "page_title", "edits", "rank")


def with_window_start(df: DataFrame) -> DataFrame:
    """Adds window_start: the window's start as a zone-less UTC timestamp."""
    return df.withColumn("window_start", utc_wall_clock(F.col("window.start")))


def _check_rows(n: int) -> int:
    if not MIN_ROWS <= n <= MAX_ROWS:
        raise ValueError(f"rows to show must be within {MIN_ROWS}..{MAX_ROWS}, got {n}")
    return n


def guarded_select(df: DataFrame, wanted: list[str]) -> DataFrame:
    """Keeps whichever of the wanted columns the table has, in the wanted order."""
    return df.select([c for c in wanted if c in df.columns])


def newest_first(df: DataFrame, measure: str, keys: list[str], wanted: list[str], n: int) -> DataFrame:
    """One global list: newest window first, then `measure` descending, then the
    key columns as tie-breaks; the first n rows. Planned as a TakeOrderedAndProject
    (a bounded top-n per partition, then a merge), never a full sort."""
    shown = guarded_select(with_window_start(df), wanted)
    order = [F.col("window_start").desc_nulls_last(), F.col(measure).desc_nulls_last()] + [F.col(k).asc_nulls_first() for k in keys]
    return shown.orderBy(*order).limit(_check_rows(n))


def top_pages_view(pages: DataFrame, n: int = DEFAULT_ROWS) -> DataFrame:
    return newest_first(pages, "edits", ["project", "page_title"], ["window_start", "project", "page_title", "edits"], n)


def latest_spikes(spike_rows: DataFrame, n: int = DEFAULT_ROWS) -> DataFrame:
    return newest_first(spike_rows, "ratio", ["project"], ["window_start", "project", "edits_1m", "edits_10m", "ratio"], n)


def top_cross_project_pages(cross: DataFrame, n: int = DEFAULT_ROWS) -> DataFrame:
    return newest_first(
        cross, "total_edits", ["page_title"], ["window_start", "page_title", "projects", "total_edits", "n_projects"], n
    )


def top_pages_per_window_query(spark, folder: str) -> DataFrame:
    return top_pages_per_window(page_activity(analytic_edits(spark, folder)))


def top_pages_view_query(spark, folder: str) -> DataFrame:
    return top_pages_view(page_activity(analytic_edits(spark, folder)))


def latest_spikes_query(spark, folder: str) -> DataFrame:
    return latest_spikes(spikes(analytic_edits(spark, folder)))


def top_cross_project_pages_query(spark, folder: str) -> DataFrame:
    return top_cross_project_pages(cross_project_pages(analytic_edits(spark, folder)))


# ---------------------------------------------------------------------------
# DuckDB statements of the same results, used by the tests.

_PAGES_CTE = f"""{ENRICHED_EDITS_CTE.strip()},{sliding_windows_cte(MINUTE_US, 10)},
pages AS (
  SELECT start_us, project, page_title, count(*) AS edits FROM slid GROUP BY ALL
)"""

TOP_PAGES_PER_WINDOW_SQL = f"""
WITH {_PAGES_CTE}
SELECT {window_struct_sql('start_us', str(10 * MINUTE_US))} AS window, project, page_title, edits,
       CAST(rank() OVER (PARTITION BY start_us ORDER BY edits DESC) AS INTEGER) AS rank
FROM pages
QUALIFY rank() OVER (PARTITION BY start_us ORDER BY edits DESC) <= 30
"""

TOP_PAGES_VIEW_SQL = f"""
WITH {_PAGES_CTE}
SELECT make_timestamp(start_us) AS window_start, project, page_title, edits
FROM pages
ORDER BY start_us DESC, edits DESC, project ASC NULLS FIRST, page_title ASC NULLS FIRST
LIMIT 30
"""

LATEST_SPIKES_SQL = (
    "WITH spikes AS ("
    + spikes_sql(MINUTE_US)
    + """)
SELECT CAST("window".start AT TIME ZONE 'UTC' AS TIMESTAMP) AS window_start, project, edits_1m, edits_10m, ratio
FROM spikes
ORDER BY window_start DESC, ratio DESC, project ASC NULLS FIRST
LIMIT 30
"""
)

TOP_CROSS_PROJECT_PAGES_SQL = f"""
WITH {ENRICHED_EDITS_CTE.strip()},{sliding_windows_cte(MINUTE_US, 10)},
cross_pages AS (
  SELECT start_us, page_title,
         list_sort(list(DISTINCT project) FILTER (WHERE project IS NOT NULL)) AS projects,
         count(*) AS total_edits, CAST(count(DISTINCT project) AS INTEGER) AS n_projects
  FROM slid GROUP BY start_us, page_title HAVING count(DISTINCT project) >= 2
)
SELECT make_timestamp(start_us) AS window_start, page_title, projects, total_edits, n_projects
FROM cross_pages
ORDER BY start_us DESC, total_edits DESC, page_title ASC NULLS FIRST
LIMIT 30
"""
