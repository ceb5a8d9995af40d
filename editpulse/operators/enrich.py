"""Enrichment of bronze change events into the edit stream.

Adds the event time, the byte delta, the project key and the page key. The
page key is the title unchanged: "cross-language" matching in the analytics is
on identical title strings, so no trimming, case folding or Unicode
normalisation is applied anywhere.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from editpulse.functions.time import parse_event_time
from editpulse.sources.tables import read_table


def event_time(meta_dt: Column) -> Column:
    return parse_event_time(meta_dt)


def byte_delta(length_new: Column, length_old: Column) -> Column:
    """New length minus old length; NULL if either is missing (or on overflow)."""
    return F.try_subtract(length_new, length_old)


def project_key(server_name: Column, wiki: Column) -> Column:
    """The site host, falling back to the wiki id."""
    return F.coalesce(server_name, wiki)


def enrich(change_events: DataFrame, *extra: str) -> DataFrame:
    """Flat change events (meta_dt, server_name, ...) -> the enriched edit stream.

    One row per input row, repeated deliveries kept. Columns: rc_id, event_id,
    bronze_file, ts, delta_bytes, project, page_title, bot, and any extra ones. Queries
    that use only some of these let Catalyst prune the rest from the scan.
    """
    return with_event_time(change_events, F.col("meta_dt")).select(
        F.col("rc_id"),
        F.col("meta_id").alias("event_id"),
        F.col("bronze_file"),
        F.col("ts"),
        byte_delta(F.col("length_new"), F.col("length_old")).cast("int").alias("delta_bytes"),
        project_key(F.col("server_name"), F.col("wiki")).alias("project"),
        F.col("title").alias("page_title"),
        F.col("bot"),
        *extra,
    )


def with_event_time(df: DataFrame, text: Column) -> DataFrame:
    """Adds `ts`, parsed once per row.

    Every window drops rows whose ts is NULL, and Catalyst pushes that filter
    below a projection by inlining the expression, which would parse the text
    twice. Attaching ts through a one-element generator keeps the filter above
    it; columns the query does not use are still pruned from the scan."""
    return df.select("*", F.inline(F.array(F.struct(event_time(text).alias("ts")))))


def enrich_bronze(bronze: DataFrame) -> DataFrame:
    """Nested bronze records (meta.dt, length.new, ...) -> the four derived columns
    ts, delta_bytes, project, page_title, plus bot; other columns are kept."""
    return with_event_time(bronze, F.col("meta.dt")).select(
        "*",
        byte_delta(F.col("length.new"), F.col("length.old")).cast("int").alias("delta_bytes"),
        project_key(F.col("server_name"), F.col("wiki")).alias("project"),
        F.col("title").alias("page_title"),
    )


def read_change_events(spark, folder: str) -> DataFrame:
    """The change_events table of a folder of Parquet tables."""
    return read_table(spark, folder, "change_events")


def analytic_edits(spark, folder: str) -> DataFrame:
    """The enriched columns the analytics read (ts, project, page_title, bot);
    Catalyst prunes the scan to the source columns behind them."""
    return enrich(read_change_events(spark, folder)).select("ts", "project", "page_title", "bot")


def enriched_edits(spark, folder: str) -> DataFrame:
    """Every change event of `folder` with event time, byte delta, project and page keys."""
    return enrich(read_change_events(spark, folder))


# The same enrichment in DuckDB, used by the tests as an independent statement
# of the rules. It is the leading CTE of every analytics check below.
ENRICHED_EDITS_CTE = r"""
enriched AS (
  SELECT rc_id, meta_id AS event_id, bronze_file,
         CASE WHEN regexp_matches(meta_dt,
                '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$')
                AND meta_dt NOT LIKE '%' || chr(10)
              THEN try_cast(
                regexp_extract(meta_dt, '^(\d{4}-\d{2}-\d{2})', 1) || ' '
                || regexp_extract(meta_dt, '^.{11}(\d{2}:\d{2}:\d{2})', 1) || '.'
                || rpad(substr(regexp_extract(meta_dt, '^.{19}\.(\d+)', 1), 1, 6), 6, '0')
                || coalesce(nullif(replace(regexp_extract(meta_dt, '(Z|[+-]\d{2}:\d{2})$', 1), 'Z', '+00:00'), ''), '+00:00')
                AS TIMESTAMPTZ)
         END AS ts,
         CAST(length_new - length_old AS INTEGER) AS delta_bytes,
         coalesce(server_name, wiki) AS project,
         title AS page_title,
         bot
  FROM change_events
)"""

ENRICHED_EDITS_SQL = "WITH " + ENRICHED_EDITS_CTE.strip() + "\nSELECT * FROM enriched"
