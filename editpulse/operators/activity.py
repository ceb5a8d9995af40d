"""Per-project activity in tumbling windows (the by_project gold table).

edits counts rows, unique_pages counts distinct non-NULL titles and
bots_share is the fraction of rows with bot = true (NULL counts as not a bot).
Every delivered row counts, repeats included; rows without an event time fall
in no window and a NULL project is its own group.

Plan: one hash aggregate keyed on (window, project) with map-side partial
aggregation, so a hot project or minute is combined before the shuffle. The
exact distinct count makes Spark first aggregate on (window, project, title)
and then on (window, project): two shuffles, both partially aggregated, so no
single (window, project) group is ever gathered whole into one task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from editpulse.operators.enrich import ENRICHED_EDITS_CTE, analytic_edits


def project_activity(edits: DataFrame, size: str = "1 minute", exact: bool = True, rsd: float = 0.05) -> DataFrame:
    """Edits, distinct pages and bot share per project per `size` window.

    `exact=False` estimates the distinct page count with HyperLogLog++
    (`approx_count_distinct`, relative standard deviation `rsd`), which is also
    what a streaming query can keep in bounded state.
    """
    distinct_pages = (
        F.count_distinct("page_title") if exact else F.approx_count_distinct("page_title", rsd)
    ).alias("unique_pages")
    return (
        edits.where(F.col("ts").isNotNull())
        .groupBy(F.window("ts", size).alias("window"), F.col("project"))
        .agg(
            F.count(F.lit(1)).alias("edits"),
            distinct_pages,
            (F.count_if(F.col("bot")) / F.count(F.lit(1))).cast("double").alias("bots_share"),
        )
    )


def project_activity_query(spark, folder: str) -> DataFrame:
    """by_project over a folder's change events, with the exact distinct page count."""
    return project_activity(analytic_edits(spark, folder))


def project_activity_approx_query(spark, folder: str) -> DataFrame:
    """by_project with the HyperLogLog++ page estimate, as the streaming job keeps it."""
    return project_activity(analytic_edits(spark, folder), exact=False)


def window_struct_sql(start_us: str, width_us: str) -> str:
    """DuckDB: a {start, end} window struct from a start and width in microseconds."""
    return (
        f"struct_pack(start := make_timestamp({start_us}) AT TIME ZONE 'UTC', "
        f"\"end\" := make_timestamp({start_us} + {width_us}) AT TIME ZONE 'UTC')"
    )


# by_project in DuckDB: the statement the tests compare project_activity with.
PROJECT_ACTIVITY_SQL = f"""
WITH {ENRICHED_EDITS_CTE.strip()},
minutes AS (
  SELECT (epoch_us(ts) // 60000000) * 60000000 AS start_us, project, page_title, bot
  FROM enriched WHERE ts IS NOT NULL
)
SELECT {window_struct_sql('start_us', '60000000')} AS window, project,
       count(*) AS edits,
       count(DISTINCT page_title) AS unique_pages,
       CAST(count(*) FILTER (WHERE bot) AS DOUBLE) / count(*) AS bots_share
FROM minutes GROUP BY start_us, project
"""
