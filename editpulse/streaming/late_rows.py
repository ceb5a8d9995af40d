"""The rows a windowed streaming count leaves out as too late.

Structured Streaming drops a late row silently (only a counter,
numRowsDroppedByWatermark, records it). This job lists those rows: it runs
over the same micro-batches as the by_project stream and applies the same
rule. The watermark at the start of batch b is the largest event time of
batches before b minus the delay (none for the first batch); a row whose
1-minute window ends at or before it counts in no window.

The running largest event time is the only state (see clock.py), so a restart
from the checkpoint replays a batch with the same watermark. Each batch's output
is written under its own batch_id folder with overwrite, so a replayed batch
replaces, never duplicates, its rows.

With `by_file`, each bronze file of a micro-batch is judged as if it were a
micro-batch of its own, so that a batch may read many of them.
"""

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from editpulse.sources.gold import is_missing_path
from editpulse.streaming.clock import EventClock, with_clock
from editpulse.streaming.gold_job import WATERMARK_DELAY

LATE_ROWS = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("bronze_file", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("project", T.StringType()),
        T.StructField("lateness", T.DayTimeIntervalType(T.DayTimeIntervalType.DAY, T.DayTimeIntervalType.SECOND)),
    ]
)


def late_rows(edits: DataFrame, mark: Column, window: str = "1 minute") -> DataFrame:
    """The edits whose window ends at or before the watermark `mark`, and by how much they are late."""
    late = edits.where(F.window("ts", window)["end"] <= mark)
    return late.select("event_id", "bronze_file", "ts", "project", (mark - F.col("ts")).alias("lateness"))


class LateRowsWriter:
    """A foreachBatch function listing each batch's too-late rows.

    Each batch costs one pass over its rows (the late rows are written while
    an Observation collects the batch's largest event time) and one small
    write of the new running maximum. With `by_file`, its rows are kept for a
    second pass, as the event times of its bronze files are needed first.
    """

    def __init__(
        self, out_path: str, state_path: str, delay: str = WATERMARK_DELAY, window: str = "1 minute", by_file: bool = False
    ):
        self.out_path, self.delay, self.window, self.by_file = out_path, F.expr(f"INTERVAL '{delay}'"), window, by_file
        self.clock = EventClock(state_path)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        previous = self.clock.before(spark, batch_id)
        timed = batch.where(F.col("ts").isNotNull())
        if self.by_file:
            timed = timed.persist()
            try:
                self._write(late_rows(with_clock(timed, previous), F.col("clock") - self.delay, self.window), batch_id)
                newest = timed.agg(F.max("ts")).first()[0]
            finally:
                timed.unpersist()
        elif previous is None:
            newest = timed.agg(F.max("ts")).first()[0]
        else:
            seen = Observation(f"late_rows_{batch_id}")
            mark = F.lit(previous).cast("timestamp") - self.delay
            self._write(late_rows(timed.observe(seen, F.max("ts").alias("max_ts")), mark, self.window), batch_id)
            newest = seen.get.get("max_ts")
        self.clock.advance(spark, batch_id, newest)

    def _write(self, late: DataFrame, batch_id: int) -> None:
        late.write.mode("overwrite").parquet(f"{self.out_path}/batch_id={batch_id}")


def start_late_rows(
    edits: DataFrame,
    out_path: str,
    checkpoint: str,
    delay: str = WATERMARK_DELAY,
    available_now: bool = True,
    by_file: bool = False,
):
    writer = (
        edits.writeStream.foreachBatch(LateRowsWriter(out_path, f"{checkpoint}/max_event_time", delay, by_file=by_file))
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_late_rows(spark: SparkSession, out_path: str) -> DataFrame:
    try:
        return spark.read.schema(LATE_ROWS).parquet(out_path).select(*LATE_ROWS.fieldNames())
    except AnalysisException as err:
        if not is_missing_path(err):
            raise
        return spark.createDataFrame([], LATE_ROWS)
