"""How long edits take to reach the feed client.

The streaming tables leave out edits that come later than the watermark delay;
this report shows, per project and hour, how many that would be.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from editpulse.operators.enrich import enrich_bronze
from editpulse.operators.ingest import kept_payloads, read_frames
from editpulse.session import stored
from editpulse.sources.bronze import parse_bronze
from editpulse.streaming.gold_job import WATERMARK_DELAY


def edit_delays(frames: DataFrame, watermark_delay: str = WATERMARK_DELAY) -> DataFrame:
    """(window, project, delay in microseconds, late) of each article edit with an event time."""
    edits = enrich_bronze(parse_bronze(kept_payloads(frames, "received_at"))).where(F.col("ts").isNotNull())
    micros = F.unix_micros("received_at") - F.unix_micros("ts")
    late = F.col("received_at") > F.col("ts") + F.expr(f"INTERVAL '{watermark_delay}'")
    return edits.select(F.window("received_at", "1 hour").alias("window"), "project", micros.alias("delay"), late.alias("late"))


def summarise_delays(delays: DataFrame) -> DataFrame:
    """Median, 99th percentile and largest delay, in seconds, per hour and project.

    A delay is the time received minus the event time; it is negative if the
    site's clock is ahead. Both percentiles are delays that occurred. They are
    looked for in two steps, so that no task holds all delays of a busy
    project: counts by whole second tell in which second each one lies, then only
    that second's delays are ranked.
    """
    counted = (
        delays.groupBy("window", "project", "delay")
        .agg(F.count(F.lit(1)).alias("n"), F.count_if("late").alias("late"))
        .withColumn("second", F.floor(F.col("delay") / 1_000_000))
    )
    counted = stored(counted, "delays")
    group = Window.partitionBy("window", "project")
    seconds = (
        counted.groupBy("window", "project", "second")
        .agg(F.sum("n").alias("n"), F.sum("late").alias("late"), F.max("delay").alias("largest"))
        .withColumn("edits", F.sum("n").over(group))
        .withColumn("before", F.sum("n").over(group.orderBy("second")) - F.col("n"))
    )
    seconds = stored(seconds, "delay-seconds")
    percent = F.explode(F.array(F.lit(50), F.lit(99))).alias("percent")
    holding = seconds.select("*", percent).where("100 * before < percent * edits AND percent * edits <= 100 * (before + n)")
    holding = holding.select(F.struct("window", "project", "second").alias("at"), "percent", "before", "edits")
    ranked = counted.join(holding, F.struct("window", "project", "second") == F.col("at")).withColumn(
        "reached", F.col("before") + F.sum("n").over(Window.partitionBy("at", "percent").orderBy("delay"))
    )
    percentile = lambda p: F.min(F.when(F.col("percent") == p, F.col("delay"))) / 1e6
    percentiles = (
        ranked.where("100 * reached >= percent * edits")
        .groupBy(F.struct("window", "project").alias("of"))
        .agg(percentile(50).alias("median_delay"), percentile(99).alias("p99_delay"))
    )
    totals = seconds.groupBy("window", "project").agg(
        F.sum("n").alias("edits"), (F.max("largest") / 1e6).alias("max_delay"), F.sum("late").alias("late_edits")
    )
    return totals.join(percentiles, F.struct("window", "project") == F.col("of")).select(
        "window", "project", "edits", "median_delay", "p99_delay", "max_delay", "late_edits"
    )


def feed_delay_query(spark, folder: str) -> DataFrame:
    return summarise_delays(edit_delays(read_frames(spark, folder)))
