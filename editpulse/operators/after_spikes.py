"""Each edit with its project's latest spike before it, to see which pages carried on after the burst."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from editpulse.operators.enrich import ENRICHED_EDITS_CTE, enriched_edits
from editpulse.operators.sliding import SPIKES_SQL, SHORT, spikes


def latest_spikes_by_hour(hours: DataFrame, found: DataFrame) -> DataFrame:
    """(project, hour, candidates): the spikes that end in the hour, and the last one that ended before it.

    hours holds the wanted (project, hour) pairs. Only one row per project and
    hour goes through the window function, never the edits.
    """
    ended = found.select("project", F.date_trunc("hour", "window.end").alias("hour"), F.struct(F.col("window.end").alias("end"), "window", "ratio").alias("spike"))
    own = ended.groupBy("project", "hour").agg(F.collect_list("spike").alias("own"))
    rows = hours.join(own, ["project", "hour"], "full")
    before = Window.partitionBy("project").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    last = F.last(F.array_max("own"), ignorenulls=True).over(before)
    return rows.withColumn("last", last).select(
        "project", "hour", F.filter(F.concat(F.array("last"), F.coalesce("own", F.array())), lambda spike: spike.isNotNull()).alias("candidates")
    )


def edits_after_spikes(edits: DataFrame, found: DataFrame, size: str = SHORT) -> DataFrame:
    """Every edit with spike_window, spike_ratio, seconds_since the spike's end, and whether its page was edited in the spike.

    A spike counts from the instant at which its window ends. Edits with no spike
    before them, no time or no project have NULL in these columns. found holds at
    most one spike per project and window of the given size.
    """
    placed = edits.withColumn("hour", F.date_trunc("hour", "ts"))
    hours = placed.select("project", "hour").where("project IS NOT NULL AND hour IS NOT NULL").distinct()
    latest = F.array_max(F.filter("candidates", lambda spike: spike["end"] <= F.col("ts")))
    matched = placed.join(latest_spikes_by_hour(hours, found), ["project", "hour"], "left").withColumn("spike", latest)
    pages = (
        edits.where("ts IS NOT NULL AND page_title IS NOT NULL")
        .select("project", "page_title", F.window("ts", size).alias("spike_window"))
        .join(found.select("project", F.col("window").alias("spike_window")), ["project", "spike_window"], "left_semi")
        .distinct()
        .withColumn("edited", F.lit(True))
    )
    return (
        matched.withColumn("spike_window", F.col("spike.window"))
        .join(pages, ["project", "page_title", "spike_window"], "left")
        .select(
            "event_id",
            "bronze_file",
            "ts",
            "project",
            "page_title",
            "spike_window",
            F.col("spike.ratio").alias("spike_ratio"),
            ((F.unix_micros("ts") - F.unix_micros("spike.end")) / 1e6).alias("seconds_since"),
            F.when(F.col("spike").isNotNull(), F.coalesce("edited", F.lit(False))).alias("on_spike_page"),
        )
    )


def edits_after_spikes_query(spark, folder: str) -> DataFrame:
    edits = enriched_edits(spark, folder)
    return edits_after_spikes(edits, spikes(edits))


EDITS_AFTER_SPIKES_SQL = f"""
WITH {ENRICHED_EDITS_CTE.strip()},
found AS (SELECT project AS spiked, "window" AS spike_window, "window"."end" AS ended, ratio FROM ({SPIKES_SQL})),
pages AS (
  SELECT DISTINCT f.spiked, f.ended, e.page_title AS title FROM found f
  JOIN enriched e ON e.project = f.spiked AND e.ts >= f.spike_window.start AND e.ts < f.ended WHERE e.page_title IS NOT NULL
)
SELECT event_id, bronze_file, ts, project, page_title, spike_window, ratio AS spike_ratio,
       (epoch_us(ts) - epoch_us(f.ended)) / 1e6 AS seconds_since,
       CASE WHEN f.ended IS NOT NULL THEN title IS NOT NULL END AS on_spike_page
FROM enriched e ASOF LEFT JOIN found f ON e.project = f.spiked AND e.ts >= f.ended
LEFT JOIN pages p ON p.spiked = f.spiked AND p.ended = f.ended AND p.title = e.page_title
"""
