"""Keeps track of event time bronze file by bronze file while a stream reads many of them at once.

A stream that reads one bronze file per micro-batch pays the fixed cost of a
micro-batch for every 50 edits. To read many, a job needs to know how far event
time had come before each of them (the row's `clock`), and judges lateness by
that. Its rows are then those of one bronze file per micro-batch.

The largest event time so far is the only state: one row per micro-batch, written
under the checkpoint, so a restart replays a micro-batch with the same clocks.
Bronze files must arrive whole and in the order of their names.
"""

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from editpulse.sources.gold import is_missing_path
from editpulse.streaming.gold_job import run_to_end

_MAX_TS = T.StructType([T.StructField("batch_id", T.LongType()), T.StructField("max_ts", T.TimestampType())])

# Small row groups, so that several tasks can read the one file of a micro-batch.
ROW_GROUP_BYTES = 2 * 1024 * 1024


class EventClock:
    """The largest event time of the micro-batches so far.

    It is kept in memory between consecutive micro-batches of one run. After a
    restart, or when a micro-batch is replayed, it is read back from what earlier
    ones wrote.
    """

    def __init__(self, state_path: str):
        self.state_path, self.next_batch, self.running = state_path, None, None

    def before(self, spark: SparkSession, batch_id: int) -> dt.datetime | None:
        if batch_id != self.next_batch:
            self.running = self._written_before(spark, batch_id)
        return self.running

    def advance(self, spark: SparkSession, batch_id: int, newest: dt.datetime | None) -> None:
        self.running = max((t for t in (self.running, newest) if t is not None), default=None)
        spark.createDataFrame([(batch_id, self.running)], _MAX_TS).write.mode("overwrite").parquet(
            f"{self.state_path}/batch_id={batch_id}"
        )
        self.next_batch = batch_id + 1

    def _written_before(self, spark: SparkSession, batch_id: int):
        try:
            prior = spark.read.schema(_MAX_TS).parquet(self.state_path).where(F.col("batch_id") < batch_id)
        except AnalysisException as err:
            if not is_missing_path(err):
                raise
            return None
        return prior.agg(F.max("max_ts")).first()[0]


def with_clock(edits: DataFrame, before: dt.datetime | None) -> DataFrame:
    """Adds `clock` to the edits of a micro-batch: the largest event time of all
    bronze files before the row's own, `before` being that of earlier micro-batches.

    The running maximum goes over one row per bronze file of the micro-batch."""
    newest = edits.groupBy("bronze_file").agg(F.max("ts").alias("newest"))
    earlier = Window.orderBy("bronze_file").rowsBetween(Window.unboundedPreceding, -1)
    clock = F.greatest(F.max("newest").over(earlier), F.lit(before).cast("timestamp"))
    clocks = newest.select("bronze_file", clock.alias("clock"))
    return edits.join(F.broadcast(clocks), "bronze_file", "left").select(*edits.columns, "clock")


def clocked_edits(edits: DataFrame, path: str, checkpoint: str) -> DataFrame:
    """The edit stream with each row's clock, for jobs that judge lateness by it.

    Reads what has arrived to its end, resuming from the checkpoint, and appends it
    to the folder `path`; returns that folder as a stream. Each micro-batch becomes
    one file, so that whoever reads the files one by one sees event time advance as
    it did here. A replayed micro-batch replaces its file, which nobody has read yet.
    """
    spark, clock = edits.sparkSession, EventClock(f"{checkpoint}/max_event_time")

    def write(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        batch = batch.persist()
        try:
            rows = with_clock(batch, clock.before(session, batch_id)).repartition(1)
            rows.write.mode("overwrite").option("parquet.block.size", ROW_GROUP_BYTES).parquet(f"{path}/{batch_id}")
            clock.advance(session, batch_id, batch.agg(F.max("ts")).first()[0])
        finally:
            batch.unpersist()

    run_to_end([edits.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()])
    schema = T.StructType([*edits.schema.fields, T.StructField("clock", T.TimestampType())])
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", True).parquet(path)
