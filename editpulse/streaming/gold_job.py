"""The streaming bronze-to-gold job: one bronze source feeding four gold tables.

Every gold stream is the batch analytic over a watermarked edit stream:

- a 20-minute event-time watermark (the largest ts of earlier micro-batches
  minus the delay) bounds lateness; a row counts in a window only while the
  window is still open, so a late row can count in some sliding windows only;
- append mode writes each window once, final, when the watermark passes its
  end, and then drops its state, so state stays bounded by the open windows;
- every query has one stateful operator, so lateness is judged by the
  watermark at the start of each micro-batch (see with_state_settings);
- each table has its own query, checkpoint and Parquet sink (exactly-once via
  the sink's commit log), so one table can be restarted or rebuilt alone;
- edits may come many bronze files per micro-batch and carry their own clock
  (see clock.py); lateness is then judged by that clock,
  as if each bronze file were a micro-batch. The stream's watermark is never
  ahead of it, so no window closes too early.

Spikes need the 1-minute count next to the 10-minute count ending at the same
instant. By default both come from one sliding aggregate; as an option they
are two aggregates joined stream-to-stream on (window_time, project), where
window_time carries the event-time watermark through the join so its state
is evicted as windows close (keying on a plain window.end would keep join
state forever).
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from editpulse.operators.sliding import LONG, MIN_BASELINE, MIN_RATIO, SHORT, score_spikes

# Lateness tolerated before a window is closed.
WATERMARK_DELAY = "20 minutes"

GOLD_TABLES = ("by_project", "top_pages", "spikes_v2", "crosslang_v2")


def watermarked(edits: DataFrame, delay: str = WATERMARK_DELAY) -> DataFrame:
    """The edits with their watermark; a row's clock becomes late_before, the watermark before its bronze file."""
    marked = edits.withWatermark("ts", delay)
    if "clock" not in edits.columns:
        return marked
    return marked.withColumn("late_before", F.col("clock") - F.expr(f"INTERVAL '{delay}'")).drop("clock")


def in_windows(edits: DataFrame, size: str, slide: str | None = None) -> DataFrame:
    """The edits once for each `window` they fall in, without those windows that had closed before their bronze file."""
    rows = edits.select("*", F.window("ts", size, slide).alias("window"))
    if "late_before" not in edits.columns:
        return rows
    return rows.where(F.col("late_before").isNull() | (F.col("window.end") > F.col("late_before")))


def stream_project_activity(edits: DataFrame, exact: bool = False, size: str = SHORT) -> DataFrame:
    """by_project: edits, distinct titles and bot share per project per minute.

    Streams cannot keep an exact COUNT(DISTINCT); `exact` keeps the window's set
    of titles instead (bounded by the titles edited in one minute), otherwise a
    HyperLogLog++ sketch."""
    pages = F.size(F.collect_set("page_title")).cast("long") if exact else F.approx_count_distinct("page_title")
    return (
        in_windows(edits, size)
        .groupBy("window", "project")
        .agg(
            F.count(F.lit(1)).alias("edits"),
            pages.alias("unique_pages"),
            (F.count_if(F.col("bot")) / F.count(F.lit(1))).cast("double").alias("bots_share"),
        )
    )


def stream_page_activity(edits: DataFrame, size: str = LONG, slide: str = SHORT) -> DataFrame:
    """top_pages: edits per sliding window, project and title."""
    return in_windows(edits, size, slide).groupBy("window", "project", "page_title").agg(F.count(F.lit(1)).alias("edits"))


def stream_spikes(
    edits: DataFrame,
    short: str = SHORT,
    long: str = LONG,
    periods: int = 10,
    min_baseline: int = MIN_BASELINE,
    min_ratio: float = MIN_RATIO,
    method: str = "aggregate",
) -> DataFrame:
    """spikes_v2: each closed short window's count next to the count of the
    long window ending at the same instant; then ratio, filter and score.

    Both windows end at the same instant, so a late row is judged the same way
    by both: a row of the current minute counts in the short window exactly
    when it counts in the long one. `method="aggregate"` (default) therefore
    takes both counts from one sliding aggregate, the short one as
    count_if(ts >= end - short): one shuffle, one state store, no join state.
    `method="join"` computes the two counts as separate stateful aggregates and
    joins them on (window_time, project); window_time keeps the event-time
    watermark on the join key, so join state is evicted as windows close.
    """
    counted = edits.where(F.col("project").isNotNull())
    if method == "aggregate":
        aligned = (
            in_windows(counted, long, short)
            .withColumnRenamed("window", "w")
            .groupBy("w", "project")
            .agg(
                F.count_if(F.col("ts") >= F.col("w.end") - F.expr(f"INTERVAL '{short}'")).alias("edits_1m"),
                F.count(F.lit(1)).alias("edits_10m"),
            )
            .where(F.col("edits_1m") > 0)
            .select(
                F.struct((F.col("w.end") - F.expr(f"INTERVAL '{short}'")).alias("start"), F.col("w.end").alias("end")).alias(
                    "window"
                ),
                "project",
                "edits_1m",
                "edits_10m",
            )
        )
        return score_spikes(aligned, periods, min_baseline, min_ratio)
    if method != "join":
        raise ValueError(f"unknown spike method {method!r}")
    short_counts = (
        in_windows(counted, short)
        .withColumnRenamed("window", "w")
        .groupBy("w", "project")
        .agg(F.count(F.lit(1)).alias("edits_1m"))
        .select(F.window_time("w").alias("tick"), "project", "edits_1m")
    )
    long_counts = (
        in_windows(counted, long, short)
        .withColumnRenamed("window", "w")
        .groupBy("w", "project")
        .agg(F.count(F.lit(1)).alias("edits_10m"))
        .select(F.window_time("w").alias("tick"), F.col("project").alias("_project"), "edits_10m")
    )
    joined = short_counts.join(
        long_counts, (short_counts["tick"] == long_counts["tick"]) & (F.col("project") == F.col("_project")), "inner"
    )
    end = short_counts["tick"] + F.expr("INTERVAL 1 MICROSECOND")
    aligned = joined.select(
        F.struct((end - F.expr(f"INTERVAL '{short}'")).alias("start"), end.alias("end")).alias("window"),
        "project",
        "edits_1m",
        "edits_10m",
    )
    return score_spikes(aligned, periods, min_baseline, min_ratio)


def stream_cross_project_pages(edits: DataFrame, size: str = LONG, slide: str = SHORT, min_projects: int = 2) -> DataFrame:
    """crosslang_v2: titles edited in two or more projects within a sliding
    window, in one stateful aggregate (project sets are bounded by the sites)."""
    return (
        in_windows(edits, size, slide)
        .groupBy("window", "page_title")
        .agg(F.array_sort(F.collect_set("project")).alias("projects"), F.count(F.lit(1)).alias("total_edits"))
        .withColumn("n_projects", F.size("projects"))
        .where(F.col("n_projects") >= min_projects)
    )


def gold_streams(
    edits: DataFrame, delay: str = WATERMARK_DELAY, exact_pages: bool = False, spike_method: str = "aggregate"
) -> dict[str, DataFrame]:
    """The four gold streams over one watermarked edit stream."""
    src = watermarked(edits, delay)
    return {
        "by_project": stream_project_activity(src, exact=exact_pages),
        "top_pages": stream_page_activity(src),
        "spikes_v2": stream_spikes(src, method=spike_method),
        "crosslang_v2": stream_cross_project_pages(src),
    }


def start_append(
    df: DataFrame,
    path: str,
    checkpoint: str,
    name: str | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
    partition_by: list[str] | None = None,
) -> StreamingQuery:
    """Appends finished rows of a stream to a Parquet folder with its own
    checkpoint. `available_now` processes what has arrived and stops (backfill,
    scheduled runs, tests); otherwise the query runs continuously."""
    writer = (
        df.writeStream.format("parquet")
        .outputMode("append")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
    )
    if name:
        writer = writer.queryName(name)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def with_state_settings(spark: SparkSession, state_partitions: int | None, rocksdb: bool, single_operator: bool = True):
    """Session settings a stateful query takes at its first start: the number of
    state partitions, the state store, and how late rows are judged. Returns the
    old values so the caller can restore them after starting.

    With `single_operator`, chained stateful operators are turned off, so Spark
    judges a row late by the watermark at the start of its own micro-batch (a
    window that closes in this batch takes no rows of this batch that fall in
    it after the watermark passed its end). When chained operators are allowed
    (needed by the spike join), Spark judges lateness by the previous batch's
    watermark so that rows an upstream operator emits are not dropped
    downstream, and a window closing in this batch still takes this batch's
    rows."""
    keys = {
        "spark.sql.shuffle.partitions": str(state_partitions) if state_partitions else None,
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider" if rocksdb else None
        ),
        "spark.sql.streaming.statefulOperator.allowMultiple": "false" if single_operator else "true",
    }
    old = {}
    for key, value in keys.items():
        if value is not None:
            old[key] = spark.conf.get(key, None)
            spark.conf.set(key, value)
    return old


def restore(spark: SparkSession, old: dict):
    for key, value in old.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


def start_gold_job(
    spark: SparkSession,
    edits: DataFrame,
    gold_root: str,
    checkpoint_root: str,
    tables=GOLD_TABLES,
    delay: str = WATERMARK_DELAY,
    exact_pages: bool = False,
    available_now: bool = True,
    processing_time: str | None = None,
    state_partitions: int | None = None,
    rocksdb: bool = False,
    spike_method: str = "aggregate",
) -> list[StreamingQuery]:
    """Starts one query per gold table, each appending to gold_root/<table> with
    checkpoint checkpoint_root/<table>."""
    streams = gold_streams(edits, delay, exact_pages, spike_method)
    old = with_state_settings(spark, state_partitions, rocksdb, single_operator=spike_method == "aggregate")
    try:
        return [
            start_append(
                streams[t], f"{gold_root}/{t}", f"{checkpoint_root}/{t}", None, available_now, processing_time
            )
            for t in tables
        ]
    finally:
        restore(spark, old)


def run_to_end(queries: list[StreamingQuery]) -> None:
    """Waits for available-now queries to finish, raising the first failure."""
    for q in queries:
        q.awaitTermination()
    for q in queries:
        if q.exception() is not None:
            raise q.exception()


def run_gold_job(spark: SparkSession, edits: DataFrame, gold_root: str, checkpoint_root: str, **options) -> None:
    """Runs the job until its source has no new files (available-now), or, with
    available_now=False, until any one of its queries stops."""
    queries = start_gold_job(spark, edits, gold_root, checkpoint_root, **options)
    if options.get("available_now", True):
        run_to_end(queries)
    else:
        spark.streams.awaitAnyTermination()
