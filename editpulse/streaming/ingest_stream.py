"""Continuous feed ingest: frames as they are captured -> bronze JSON lines.

Frames arrive as files of captured frames (read in arrival order). Each
micro-batch keeps its article-edit payloads and writes them, in capture order,
as bronze files of at most 50 lines under bronze/batch_id=<id>, together with
a ledger row (frame_seq, value) per kept frame; a batch that keeps nothing
writes no file. Both are written with
overwrite per batch id, so a batch replayed after a failure replaces its own
output: with the checkpointed offsets this gives each kept frame exactly once.
"""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from editpulse.operators.ingest import kept_payloads
from editpulse.sources.bronze import LINES_PER_FILE, NO_CHECKSUM_FILES
from editpulse.sources.gold import is_missing_path

FRAMES = T.StructType(
    [
        T.StructField("frame_seq", T.LongType()),
        T.StructField("capture", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("block", T.StringType()),
    ]
)

LEDGER = T.StructType([T.StructField("frame_seq", T.LongType()), T.StructField("value", T.StringType())])


def read_frame_stream(spark: SparkSession, path: str, files_per_batch: int = 1) -> DataFrame:
    return spark.readStream.schema(FRAMES).option("maxFilesPerTrigger", files_per_batch).parquet(path)


def bronze_batch_writer(bronze_path: str, ledger_path: str, lines_per_file: int = LINES_PER_FILE):
    def write(frames: DataFrame, batch_id: int) -> None:
        kept = kept_payloads(frames).persist()
        try:
            if kept.isEmpty():
                return
            (
                kept.orderBy("frame_seq")
                .select("value")
                .write.mode("overwrite")
                .option("maxRecordsPerFile", lines_per_file)
                .options(**NO_CHECKSUM_FILES)
                .text(f"{bronze_path}/batch_id={batch_id}")
            )
            kept.write.mode("overwrite").parquet(f"{ledger_path}/batch_id={batch_id}")
        finally:
            kept.unpersist()

    return write


def start_feed_ingest(frames: DataFrame, bronze_path: str, ledger_path: str, checkpoint: str, available_now: bool = True):
    writer = frames.writeStream.foreachBatch(bronze_batch_writer(bronze_path, ledger_path)).option(
        "checkpointLocation", checkpoint
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_ledger(spark: SparkSession, ledger_path: str) -> DataFrame:
    try:
        return spark.read.schema(LEDGER).parquet(ledger_path).select(*LEDGER.fieldNames())
    except AnalysisException as err:
        if not is_missing_path(err):
            raise
        return spark.createDataFrame([], LEDGER)
