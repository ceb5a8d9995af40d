"""Batch jobs that write files between their stages: feed ingest to bronze,
bronze round trip and compaction, the silver table, the end-to-end run from
feed frames to gold, and the gold backfill.

Each takes a folder of source tables and writes under a fresh workspace folder
(see editpulse.session), then returns the result read back from what it wrote.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from editpulse import schemas
from editpulse.operators.activity import project_activity
from editpulse.operators.enrich import enrich, enrich_bronze, read_change_events
from editpulse.operators.ingest import kept_payloads, read_frames
from editpulse.operators.views import gold_row_counts, gold_tables
from editpulse.session import checkpoint_root, workspace
from editpulse.sources import bronze, gold, silver

# Text that one compacted file holds, about.
BYTES_PER_COMPACTED_FILE = 256 << 20

# Lines per file of bronze that only the next step of the same run reads.
LINES_PER_INTERMEDIATE_FILE = 1_000_000


def ingest_frames(frames: DataFrame, bronze_path: str, lines_per_file: int = bronze.LINES_PER_FILE) -> DataFrame:
    """Writes the kept payloads of captured frames as bronze JSON lines, in
    capture order, at most `lines_per_file` per file; returns the kept
    (frame_seq, value) rows. A range shuffle on frame_seq orders the output.
    The kept rows are checkpointed to the shared checkpoint folder first, so
    the range sampling, the write and the returned rows read them instead of
    parsing every frame three times, and a lost executor re-reads them rather
    than re-running the parse."""
    checkpoint_root(frames.sparkSession)
    kept = kept_payloads(frames).checkpoint()
    if not kept.isEmpty():
        bronze.write_lines(kept.orderBy("frame_seq").select("value"), bronze_path, lines_per_file)
    return kept


def feed_ingest_query(spark, folder: str) -> DataFrame:
    """Feed frames -> bronze files of article edits; the kept payloads."""
    return ingest_frames(read_frames(spark, folder), workspace(spark, "bronze"))


def bronze_roundtrip(spark, change_events: DataFrame, path: str, lines_per_file: int = bronze.LINES_PER_FILE) -> DataFrame:
    """Writes change events as bronze JSON lines and reads them back with the
    fixed bronze schema."""
    bronze.write_lines(bronze.to_json_lines(bronze.bronze_records(change_events)), path, lines_per_file)
    return bronze.read_bronze(spark, path)


def bronze_roundtrip_query(spark, folder: str) -> DataFrame:
    return bronze_roundtrip(spark, read_change_events(spark, folder), workspace(spark, "bronze"))


def compact_bronze(spark, change_events: DataFrame, path: str, bytes_per_file: int = BYTES_PER_COMPACTED_FILE) -> DataFrame:
    """Rewrites bronze records into fewer, larger JSON-lines files.

    Every record keeps all its feed fields plus `bronze_file`, the file it first
    arrived in. Output files are range-partitioned on (bronze_file, rc_id) so a
    compacted file covers a contiguous span of arrival time, and no single
    input file, however large, has to land in one task. Returns the compacted
    store read back in the flat change-event columns.
    """
    records = bronze.bronze_records(change_events, full=True, extra=["bronze_file"])
    size = bronze.to_json_lines(records).agg(F.sum(F.octet_length("value"))).first()[0] or 0
    n_out = max(1, math.ceil(size / bytes_per_file))
    lines = bronze.to_json_lines(records.repartitionByRange(n_out, "bronze_file", "id"))
    lines.write.text(path)
    return read_compacted(spark, path)


def read_compacted(spark, path: str) -> DataFrame:
    schema = T.StructType(schemas.FULL_BRONZE.fields + [T.StructField("bronze_file", T.StringType())])
    rows = bronze.read_bronze(spark, path, schema=schema)
    return rows.select(
        F.col("id").alias("rc_id"),
        F.col("meta.dt").alias("meta_dt"),
        F.col("meta.uri").alias("meta_uri"),
        F.col("meta.id").alias("meta_id"),
        F.col("meta.domain").alias("meta_domain"),
        F.col("meta.stream").alias("meta_stream"),
        "server_name",
        "wiki",
        "title",
        "user",
        "bot",
        "minor",
        "type",
        F.col("length.old").alias("length_old"),
        F.col("length.new").alias("length_new"),
        "comment",
        "namespace",
        F.col("revision.old").alias("revision_old"),
        F.col("revision.new").alias("revision_new"),
        "bronze_file",
    )


def bronze_compaction_query(spark, folder: str) -> DataFrame:
    return compact_bronze(spark, read_change_events(spark, folder), workspace(spark, "bronze-compacted"))


def silver_edits_query(spark, folder: str) -> DataFrame:
    """Enriched change events stored as the date-partitioned silver table."""
    path = workspace(spark, "silver")
    silver.write_silver(enrich(read_change_events(spark, folder)), path, mode="error")
    return silver.read_silver(spark, path)


def frames_to_project_activity(spark, frames: DataFrame, bronze_path: str, gold_path: str) -> DataFrame:
    """Feed frames -> bronze JSON lines -> bronze schema -> enrichment ->
    per-minute project activity (exact distinct pages) -> gold Parquet."""
    if ingest_frames(frames, bronze_path, LINES_PER_INTERMEDIATE_FILE).isEmpty():
        return gold.empty(spark, schemas.BY_PROJECT)
    edits = enrich_bronze(bronze.read_bronze(spark, bronze_path))
    gold.write_gold(project_activity(edits.select("ts", "project", "page_title", "bot")), gold_path, mode="error")
    return gold.read_whole_gold(spark, gold_path, schemas.BY_PROJECT)


def end_to_end_project_activity_query(spark, folder: str) -> DataFrame:
    return frames_to_project_activity(spark, read_frames(spark, folder), workspace(spark, "bronze"), workspace(spark, "gold"))


def backfill_gold(spark, change_events: DataFrame, gold_root: str) -> dict[str, DataFrame]:
    """Recomputes the four gold tables over the whole bronze history in batch,
    writing each to `gold_root/<table>`; returns them read back.

    The enriched edits are checkpointed to the silver table first so the four
    aggregates share one read and one parse of the raw events.
    """
    silver_path = f"{gold_root}/_silver"
    silver.write_silver(enrich(change_events), silver_path, mode="error")
    edits = silver.read_silver(spark, silver_path).select("ts", "project", "page_title", "bot")
    out = {}
    for name, table in gold_tables(edits).items():
        gold.write_gold(table, f"{gold_root}/{name}", mode="error")
        out[name] = gold.read_whole_gold(spark, f"{gold_root}/{name}", schemas.GOLD[name])
    return out


def gold_batch_backfill_query(spark, folder: str) -> DataFrame:
    """The four gold tables recomputed in batch; returns their row counts."""
    tables = backfill_gold(spark, read_change_events(spark, folder), workspace(spark, "gold"))
    return gold_row_counts(tables)
