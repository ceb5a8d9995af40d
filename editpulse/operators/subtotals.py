"""Edits and distinct pages by hour, project and bot flag, with every subtotal.

Distinct pages can't be added up afterwards, so each subtotal counts its own.
"""

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from editpulse.operators.enrich import ENRICHED_EDITS_CTE, analytic_edits

KEYS = ("hour", "project", "bot")


def activity_subtotals(edits: DataFrame) -> DataFrame:
    """One row per combination of values of each subset of hour, project and bot.

    by_hour, by_project and by_bot tell which of them a row is counted by; a NULL
    value of such a key is a group of its own. A page is a title within its
    project. Equal pages are combined before the subtotals are formed, so each
    of the eight subsets shuffles distinct pages, not edits, and no task holds
    the set of pages of a group.
    """
    hour = F.date_trunc("hour", "ts").alias("hour")
    rows = edits.select(hour, "project", "bot", F.struct("project", "page_title").alias("page"))
    pages = rows.groupBy(*KEYS, "page").agg(F.count(F.lit(1)).alias("n"))
    subsets = [[*chosen, "page"] for n in range(len(KEYS) + 1) for chosen in combinations(KEYS, n)]
    by = [(F.grouping(key) == 0).alias(f"by_{key}") for key in KEYS]
    distinct = pages.groupingSets(subsets, *KEYS, "page").agg(F.sum("n").alias("n"), *by)
    return distinct.groupBy(*KEYS, *(f"by_{key}" for key in KEYS)).agg(
        F.sum("n").alias("edits"), F.count("page.page_title").alias("unique_pages")
    )


def activity_subtotals_query(spark, folder: str) -> DataFrame:
    return activity_subtotals(analytic_edits(spark, folder))


ACTIVITY_SUBTOTALS_SQL = f"""
WITH {ENRICHED_EDITS_CTE.strip()},
hourly AS (SELECT date_trunc('hour', ts) AS hour, project, bot, page_title FROM enriched)
SELECT hour, project, bot, grouping(hour) = 0 AS by_hour, grouping(project) = 0 AS by_project, grouping(bot) = 0 AS by_bot,
       count(*) AS edits, count(DISTINCT CASE WHEN page_title IS NOT NULL THEN row(coalesce('p' || page_project, ''), page_title) END) AS unique_pages
FROM (SELECT *, project AS page_project FROM hourly)
GROUP BY CUBE (hour, project, bot)
"""
