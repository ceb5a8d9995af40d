"""Bronze layer: scan with the fixed schema, quality report, round trip,
compaction, silver table and the end-to-end run.

Bronze lines below are made up for the tests.
"""

import glob
import os

import pyarrow.parquet as pq

from editpulse.operators.enrich import enrich, read_change_events
from editpulse.plans import batch
from editpulse.sources import bronze, silver
from editpulse.session import workspace


def _lines(spark, values):
    return spark.createDataFrame([("f1", i + 1, v) for i, v in enumerate(values)], "file_name string, line_no int, value string")


def test_scan_types_and_bad_lines(spark):
    values = [
        '\ufeff{"meta":{"dt":"2026-03-02T00:00:00Z"},"title":"A","bot":true,"namespace":0,"length":{"old":1,"new":2}}\r',
        '{"bot":"true","namespace":"0","title":123,"length":{"old":"5","new":7}}',
        "   ",
        "",
        "{bad",
        "[1]",
        '{"namespace":0.0,"title":{"a":1},"extra":"x","wiki":"enwiki"}',
    ]
    rows = {r.line_no: r for r in bronze.scan_bronze_lines(_lines(spark, values)).collect()}
    assert sorted(rows) == [1, 2, 5, 6, 7]
    assert rows[1].meta.dt == "2026-03-02T00:00:00Z" and rows[1].bot is True and rows[1].namespace == 0
    assert rows[2].bot is None and rows[2].namespace is None and rows[2].title == "123"
    assert rows[2].length.old is None and rows[2].length.new == 7
    assert all(v is None for k, v in rows[5].asDict().items() if k not in ("file_name", "line_no"))
    assert all(v is None for k, v in rows[6].asDict().items() if k not in ("file_name", "line_no"))
    assert rows[7].namespace is None and rows[7].title == '{"a":1}' and rows[7].wiki == "enwiki"


def test_quality_report(spark):
    values = [
        '{"meta":{"dt":"2026-03-02T00:00:00Z"},"server_name":"a"}',
        '{"meta":{"dt":"junk"},"wiki":"w"}',
        "{}",
        "{bad",
        "",
    ]
    lines = _lines(spark, values).unionByName(
        spark.createDataFrame([("f2", 1, " ")], "file_name string, line_no int, value string")
    )
    got = {r.file_name: tuple(r)[1:] for r in bronze.quality_report(lines).collect()}
    assert got == {"f1": (4, 1, 2, 1), "f2": (0, 0, 0, 0)}


def test_roundtrip_keeps_everything(spark, data_root):
    folder = f"{data_root}/odd"
    path = workspace(spark, "bronze-test")
    events = read_change_events(spark, folder)
    back = batch.bronze_roundtrip(spark, events, path)
    expected = bronze.bronze_records(events)
    assert back.columns == expected.columns
    assert back.exceptAll(expected).count() == 0 and expected.exceptAll(back).count() == 0
    local = path.replace("file:", "")
    sizes = [sum(1 for _ in open(f, encoding="utf-8")) for f in glob.glob(f"{local}/part-*")]
    assert max(sizes) <= 50 and sum(sizes) == events.count()


def test_small_bronze_files_bring_no_second_file(spark):
    path = workspace(spark, "bronze-test")
    bronze.write_lines(spark.range(120).selectExpr("CAST(id AS STRING) AS value").coalesce(1), path)
    names = os.listdir(path.replace("file:", ""))
    assert sum(name.startswith("part-") for name in names) == 3
    assert sorted(name for name in names if not name.startswith("part-")) == ["_SUCCESS"]
    assert {row.value for row in bronze.read_lines(spark, path).collect()} == {str(n) for n in range(120)}


def test_compaction_is_lossless_and_fewer_files(spark, data_root):
    folder = f"{data_root}/sf0.01"
    path = workspace(spark, "compact-test")
    events = read_change_events(spark, folder)
    back = batch.compact_bronze(spark, events, path, bytes_per_file=1 << 20)
    assert back.columns == events.columns
    assert back.exceptAll(events).count() == 0 and events.exceptAll(back).count() == 0
    n_in = events.select("bronze_file").distinct().count()
    n_out = len(glob.glob(f"{path.replace('file:', '')}/part-*"))
    assert 1 <= n_out < n_in


def test_silver_is_partitioned_by_date(spark, data_root):
    folder = f"{data_root}/odd"
    path = workspace(spark, "silver-test")
    enriched = enrich(read_change_events(spark, folder))
    silver.write_silver(enriched, path, mode="error")
    back = silver.read_silver(spark, path)
    assert back.drop("event_date").exceptAll(enriched).count() == 0
    assert back.count() == enriched.count()
    dirs = {os.path.basename(d) for d in glob.glob(f"{path.replace('file:', '')}/event_date=*")}
    assert "event_date=__HIVE_DEFAULT_PARTITION__" in dirs and len(dirs) >= 3
    assert back.where("ts IS NULL AND event_date IS NOT NULL").count() == 0


def test_feed_ingest_writes_files_of_at_most_50(spark, data_root):
    folder = f"{data_root}/sf0.01"
    path = workspace(spark, "ingest-test")
    kept = batch.ingest_frames(spark.read.parquet(f"{folder}/feed_frames.parquet"), path)
    files = sorted(glob.glob(f"{path.replace('file:', '')}/part-*"))
    lines = [line.rstrip("\n") for f in files for line in open(f, encoding="utf-8")]
    assert all(sum(1 for _ in open(f, encoding="utf-8")) <= 50 for f in files)
    expected = [r.value for r in kept.orderBy("frame_seq").collect()]
    assert lines == expected
    frames = pq.read_table(f"{folder}/feed_frames.parquet").num_rows
    assert 0 < len(lines) < frames


def test_empty_ingest_writes_no_file(spark):
    path = workspace(spark, "ingest-empty")
    # A made-up capture holding only a heartbeat and a non-article event.
    frames = spark.createDataFrame([(1, ": ok"), (2, 'event: message\ndata: {"type":"log"}')], "frame_seq long, block string")
    assert batch.ingest_frames(frames, path).count() == 0
    assert not os.path.exists(path.replace("file:", ""))


def test_end_to_end_equals_direct_computation(spark, data_root):
    from editpulse.operators.activity import project_activity
    from editpulse.operators.enrich import enrich_bronze
    from editpulse.operators.ingest import kept_payloads, read_frames
    from editpulse.sources.bronze import parse_bronze

    folder = f"{data_root}/odd"
    frames = read_frames(spark, folder)
    through_files = batch.frames_to_project_activity(spark, frames, workspace(spark, "e2e-bronze"), workspace(spark, "e2e-gold"))
    records = parse_bronze(kept_payloads(frames).select("value")).drop("_is_object")
    direct = project_activity(enrich_bronze(records).select("ts", "project", "page_title", "bot"))
    assert through_files.count() > 0
    assert through_files.exceptAll(direct).count() == 0 and direct.exceptAll(through_files).count() == 0


def test_stamped_bronze_batches(spark):
    path = workspace(spark, "stamped")
    lines = spark.createDataFrame([(f'{{"n":{i}}}',) for i in range(120)], "value string").coalesce(1)
    bronze.write_lines(lines, path, mode="append", stamp=True)
    folders = glob.glob(f"{path.replace('file:', '')}/batch=*")
    assert len(folders) == 1 and len(os.path.basename(folders[0])) == len("batch=20240101T000000")
    sizes = sorted(sum(1 for _ in open(f, encoding="utf-8")) for f in glob.glob(f"{folders[0]}/part-*"))
    assert sizes == [20, 50, 50]
