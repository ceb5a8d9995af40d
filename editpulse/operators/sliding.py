"""Sliding-window analytics: page counts, the spike baseline, spikes and
cross-project titles.

Windows are half-open [start, end), aligned to the epoch. A `size` window
sliding by `slide` holds each row in size/slide windows; Spark's `window()`
expands each row into those windows inside whole-stage codegen, right before
a map-side partial aggregate. Busy keys shrink there; a page edited once still
sends a row for each of its windows.

Spikes compare a project's short count with the long window ending at the
same instant. Both come out of ONE sliding aggregate: a long window ending at
`end` holds the current short window's rows as those with ts >= end - slide,
so `count_if` gives the short count alongside the long one with no join and a
single shuffle keyed on (window, project).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from editpulse.operators.activity import window_struct_sql
from editpulse.operators.enrich import ENRICHED_EDITS_CTE, analytic_edits

# Window sizes of the reference job.
SHORT = "1 minute"
LONG = "10 minutes"
# Spike rule: baseline of at least 5 edits, and at least twice the average.
MIN_BASELINE = 5
MIN_RATIO = 2.0


def _interval(text: str):
    return F.expr(f"INTERVAL '{text}'")


def page_activity(edits: DataFrame, size: str = LONG, slide: str = SHORT) -> DataFrame:
    """Edits per (window, project, page_title); every page kept, unranked.

    `size` must be a whole multiple of `slide`. Edits are counted per slide first.
    A window's row then comes from the page's last count in it, which sums up the
    earlier ones, so the windows are never grouped: a task holds the counts of
    one page, and no table of all windows.
    """
    counts = (
        edits.where(F.col("ts").isNotNull())
        .groupBy(F.window("ts", slide)["start"].alias("slot"), "project", "page_title")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    page = "PARTITION BY project, page_title ORDER BY slot"
    before = f"RANGE BETWEEN INTERVAL '{size}' PRECEDING AND CURRENT ROW"
    return (
        counts.withColumn("next", F.expr(f"lead(slot) OVER ({page})"))
        .withColumn("recent", F.expr(f"collect_list(struct(slot, n)) OVER ({page} {before})"))
        .select("*", F.window("slot", size, slide).alias("window"))
        .where("next IS NULL OR next >= window.end")
        .withColumn("edits", F.expr("aggregate(recent, 0L, (sum, c) -> sum + if(c.slot >= window.start, c.n, 0L))"))
        .select("window", "project", "page_title", "edits")
    )


def project_sliding_counts(edits: DataFrame, size: str = LONG, slide: str = SHORT) -> DataFrame:
    """Edits per (sliding window, project): the spike baseline."""
    return (
        edits.where(F.col("ts").isNotNull())
        .groupBy(F.window("ts", size, slide).alias("window"), F.col("project"))
        .agg(F.count(F.lit(1)).alias("edits_10m"))
    )


def aligned_counts(edits: DataFrame, short: str = SHORT, long: str = LONG, method: str = "aggregate") -> DataFrame:
    """Each (short window, non-NULL project) with its short count and the count
    of the long window that ends at the same instant (current period included).

    `long` must be a whole multiple of `short`. `method="join"` computes the two
    counts as separate aggregates and joins them on (window end, project), the
    plan the streaming job can also use; the default takes both from one
    sliding aggregate with a single shuffle.
    """
    if method == "join":
        return _aligned_by_join(edits, short, long)
    if method != "aggregate":
        raise ValueError(f"unknown method {method!r}")
    return (
        edits.where(F.col("ts").isNotNull() & F.col("project").isNotNull())
        .select(F.window("ts", long, short).alias("w"), "ts", "project")
        .groupBy("w", "project")
        .agg(
            F.count_if(F.col("ts") >= F.col("w.end") - _interval(short)).alias("edits_1m"),
            F.count(F.lit(1)).alias("edits_10m"),
        )
        .where(F.col("edits_1m") > 0)
        .select(
            F.struct(
                (F.col("w.end") - _interval(short)).alias("start"),
                F.col("w.end").alias("end"),
            ).alias("window"),
            "project",
            "edits_1m",
            "edits_10m",
        )
    )


def _aligned_by_join(edits: DataFrame, short: str, long: str) -> DataFrame:
    counted = edits.where(F.col("ts").isNotNull() & F.col("project").isNotNull())
    short_counts = counted.groupBy(F.window("ts", short).alias("window"), F.col("project")).agg(
        F.count(F.lit(1)).alias("edits_1m")
    )
    long_counts = counted.groupBy(F.window("ts", long, short)["end"].alias("_end"), F.col("project").alias("_project")).agg(
        F.count(F.lit(1)).alias("edits_10m")
    )
    joined = short_counts.join(
        long_counts, (F.col("window.end") == F.col("_end")) & (F.col("project") == F.col("_project")), "inner"
    )
    return joined.select("window", "project", "edits_1m", "edits_10m")


def score_spikes(aligned: DataFrame, periods: int = 10, min_baseline: int = MIN_BASELINE, min_ratio: float = MIN_RATIO) -> DataFrame:
    """Ratio of the short count to the baseline's per-period average, a
    Poisson-style score, and the spike filter (both bounds inclusive)."""
    mean = F.col("edits_10m") / F.lit(float(periods))
    return (
        aligned.withColumn("ratio", F.col("edits_1m") / F.greatest(mean, F.lit(1e-6)))
        .where((F.col("edits_10m") >= min_baseline) & (F.col("ratio") >= min_ratio))
        .withColumn("score", (F.col("edits_1m") - mean) / F.sqrt(F.greatest(mean, F.lit(1.0))))
    )


def spikes(edits: DataFrame, short: str = SHORT, long: str = LONG, periods: int = 10) -> DataFrame:
    """Short windows in which a project edits at twice its baseline average or more."""
    return score_spikes(aligned_counts(edits, short, long), periods)


def cross_project_pages(edits: DataFrame, size: str = LONG, slide: str = SHORT, min_projects: int = 2) -> DataFrame:
    """Titles edited in `min_projects` or more projects within one sliding window.

    `size` must be a whole multiple of `slide`. Edits are counted per slide,
    title and project first, and titles that never reach `min_projects` projects
    are dropped, so that only counts of the others are copied into each of
    their windows. Project sets are bounded by the number of sites, and
    `total_edits` counts every row including NULL projects.
    """
    counts = (
        edits.where(F.col("ts").isNotNull())
        .groupBy(F.window("ts", slide)["start"].alias("ts"), "page_title", "project")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    shared = counts.groupBy("page_title").agg(F.size(F.collect_set("project")).alias("sites")).where(F.col("sites") >= min_projects)
    titles = shared.select(F.col("page_title").alias("_shared"))
    return (
        counts.join(titles, F.col("page_title").eqNullSafe(F.col("_shared")), "left_semi")
        .groupBy(F.window("ts", size, slide).alias("window"), F.col("page_title"))
        .agg(F.array_sort(F.collect_set("project")).alias("projects"), F.sum("n").alias("total_edits"))
        .withColumn("n_projects", F.size("projects"))
        .where(F.col("n_projects") >= min_projects)
    )


def page_activity_query(spark, folder: str) -> DataFrame:
    """top_pages over a folder's change events."""
    return page_activity(analytic_edits(spark, folder))


def project_sliding_counts_query(spark, folder: str) -> DataFrame:
    return project_sliding_counts(analytic_edits(spark, folder))


def aligned_counts_query(spark, folder: str) -> DataFrame:
    return aligned_counts(analytic_edits(spark, folder))


def spikes_query(spark, folder: str) -> DataFrame:
    """spikes_v2 over a folder's change events: 1 minute against 10."""
    return spikes(analytic_edits(spark, folder))


def spikes_hourly_query(spark, folder: str) -> DataFrame:
    """Hourly spikes: 1 hour against 10 hours, with the minute-based column names."""
    return spikes(analytic_edits(spark, folder), short="1 hour", long="10 hours")


def cross_project_pages_query(spark, folder: str) -> DataFrame:
    """crosslang_v2 over a folder's change events."""
    return cross_project_pages(analytic_edits(spark, folder))


# ---------------------------------------------------------------------------
# DuckDB statements of the same results, used by the tests.

MINUTE_US = 60_000_000
HOUR_US = 3_600_000_000


def sliding_windows_cte(width_us: int, periods: int) -> str:
    return f"""
slid AS (
  SELECT ((epoch_us(ts) // {width_us}) - i) * {width_us} AS start_us, project, page_title
  FROM enriched, range({periods}) r(i) WHERE ts IS NOT NULL
)"""


PAGE_ACTIVITY_SQL = f"""
WITH {ENRICHED_EDITS_CTE.strip()},{sliding_windows_cte(MINUTE_US, 10)}
SELECT {window_struct_sql('start_us', str(10 * MINUTE_US))} AS window, project, page_title, count(*) AS edits
FROM slid GROUP BY start_us, project, page_title
"""

PROJECT_SLIDING_COUNTS_SQL = f"""
WITH {ENRICHED_EDITS_CTE.strip()},{sliding_windows_cte(MINUTE_US, 10)}
SELECT {window_struct_sql('start_us', str(10 * MINUTE_US))} AS window, project, count(*) AS edits_10m
FROM slid GROUP BY start_us, project
"""


def aligned_sql(width_us: int) -> str:
    return f"""
WITH {ENRICHED_EDITS_CTE.strip()},
per_period AS (
  SELECT (epoch_us(ts) // {width_us}) * {width_us} AS start_us, project, count(*) AS edits_1m
  FROM enriched WHERE ts IS NOT NULL AND project IS NOT NULL GROUP BY ALL
),
aligned AS (
  SELECT start_us, project, edits_1m,
         CAST(sum(edits_1m) OVER (PARTITION BY project ORDER BY start_us
              RANGE BETWEEN {9 * width_us} PRECEDING AND CURRENT ROW) AS BIGINT) AS edits_10m
  FROM per_period
)"""


def window_of(width_us: int) -> str:
    return window_struct_sql("start_us", str(width_us))


ALIGNED_COUNTS_SQL = aligned_sql(MINUTE_US) + f"""
SELECT {window_of(MINUTE_US)} AS window, project, edits_1m, edits_10m FROM aligned
"""


def spikes_sql(width_us: int) -> str:
    return aligned_sql(width_us) + f"""
SELECT {window_of(width_us)} AS window, project, edits_1m, edits_10m,
       edits_1m / greatest(edits_10m::DOUBLE / 10.0, 1e-6) AS ratio,
       (edits_1m - edits_10m::DOUBLE / 10.0) / sqrt(greatest(edits_10m::DOUBLE / 10.0, 1.0)) AS score
FROM aligned
WHERE edits_10m >= 5 AND edits_1m / greatest(edits_10m::DOUBLE / 10.0, 1e-6) >= 2.0
"""


SPIKES_SQL = spikes_sql(MINUTE_US)
SPIKES_HOURLY_SQL = spikes_sql(HOUR_US)

CROSS_PROJECT_PAGES_SQL = f"""
WITH {ENRICHED_EDITS_CTE.strip()},{sliding_windows_cte(MINUTE_US, 10)}
SELECT {window_struct_sql('start_us', str(10 * MINUTE_US))} AS window, page_title,
       list_sort(list(DISTINCT project) FILTER (WHERE project IS NOT NULL)) AS projects,
       count(*) AS total_edits,
       CAST(count(DISTINCT project) AS INTEGER) AS n_projects
FROM slid GROUP BY start_us, page_title
HAVING count(DISTINCT project) >= 2
"""
