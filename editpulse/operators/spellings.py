"""Pages whose titles arrive in several spellings, which splits their counts in every gold table."""

import re
import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from editpulse.operators.enrich import project_key, read_change_events


def standard_title(title: str) -> str:
    """The title in NFC, with single spaces for runs of spaces and underscores, none at the ends, and a capital first letter.

    A first letter whose capital form is several letters stays as it is.
    """
    plain = re.sub("[ _]+", " ", unicodedata.normalize("NFC", title)).strip(" ")
    capital = plain[:1].upper()
    return capital + plain[1:] if len(capital) == 1 else plain


@F.pandas_udf(StringType())
def _standard_titles(titles: pd.Series) -> pd.Series:
    return titles.map(standard_title)


def page_title_spellings(change_events: DataFrame) -> DataFrame:
    """project, page_title (standard form), spellings and edits of pages with two or more spellings.

    Spark has no function for Unicode normal forms, so Python finds the standard
    form, once for each title of a project and not for each edit.
    """
    named = change_events.where("title IS NOT NULL").select(project_key(F.col("server_name"), F.col("wiki")).alias("project"), "title")
    titles = named.groupBy("project", "title").agg(F.count(F.lit(1)).alias("edits"))
    return (
        titles.groupBy("project", _standard_titles("title").alias("page_title"))
        .agg(F.collect_list("title").alias("spellings"), F.sum("edits").alias("edits"))
        .where(F.size("spellings") > 1)
    )


def page_title_spellings_query(spark, folder: str) -> DataFrame:
    return page_title_spellings(read_change_events(spark, folder))


PAGE_TITLE_SPELLINGS_SQL = """
WITH plain AS (
  SELECT coalesce(server_name, wiki) AS project, title, trim(regexp_replace(nfc_normalize(title), '[ _]+', ' ', 'g'), ' ') AS p
  FROM change_events WHERE title IS NOT NULL
)
SELECT project, upper(substr(p, 1, 1)) || substr(p, 2) AS page_title, list(DISTINCT title) AS spellings, count(*) AS edits
FROM plain GROUP BY ALL HAVING count(DISTINCT title) > 1
"""
