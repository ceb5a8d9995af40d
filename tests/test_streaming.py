"""Late data and restart on a hand-made stream: one project, 1-minute counts,
a 20-minute watermark, each arrival one bronze file and one available-now run
on the same checkpoint. The events are made up for the test."""

import json
import os

from pyspark.sql import functions as F

from editpulse import schemas
from editpulse.session import workspace
from editpulse.sources import gold
from editpulse.streaming import clock, gold_job, late_rows, replay, source, unique_stream


def _write_arrival(folder, index, times):
    path = os.path.join(folder, f"rc_2024010{index}T000000_{index:04d}.jsonl")
    with open(path, "w", encoding="utf-8") as f:
        for i, t in enumerate(times):
            record = {"id": index * 100 + i, "meta": {"dt": f"2024-01-01T{t}Z", "id": f"e{index}-{i}"}, "server_name": "p", "title": "T"}
            f.write(json.dumps(record) + "\n")
    os.utime(path, (1_700_000_000 + index, 1_700_000_000 + index))


def _run(spark, bronze, root):
    edits = source.edit_stream(spark, bronze, 1, "flat")
    queries = gold_job.start_gold_job(spark, edits, root, f"{root}/_checkpoints", tables=("by_project",), state_partitions=1)
    gold_job.run_to_end(queries)
    rows = gold.read_gold(spark, f"{root}/by_project", schemas.BY_PROJECT).collect()
    return {r.window.start.strftime("%H:%M"): r.edits for r in rows}


def test_late_rows_and_restart(spark):
    bronze = workspace(spark, "bronze-late")
    root = workspace(spark, "gold-late")
    folder = bronze[len("file:"):] if bronze.startswith("file:") else bronze
    os.makedirs(folder)

    _write_arrival(folder, 1, ["12:00:10", "12:10:10", "12:30:30"])
    assert _run(spark, bronze, root) == {"12:00": 1}

    # 12:00:20 is dropped (its window closed); 12:10:20 still counts.
    _write_arrival(folder, 2, ["12:00:20", "12:10:20", "12:15:00"])
    assert _run(spark, bronze, root) == {"12:00": 1}

    # A far-later row moves the watermark past every earlier window.
    _write_arrival(folder, 3, ["14:00:00"])
    assert _run(spark, bronze, root) == {"12:00": 1, "12:10": 2, "12:15": 1, "12:30": 1}


def test_unique_edits_across_restarts(spark):
    bronze, table = workspace(spark, "bronze-unique"), workspace(spark, "unique")
    folder = bronze[len("file:"):] if bronze.startswith("file:") else bronze
    os.makedirs(folder)
    # Made-up deliveries (event, time); each group arrives in its own run.
    arrivals = [
        [("a", "12:00:10"), ("a", "12:00:10"), ("b", "12:10:00")],
        [("a", "12:00:10"), ("b", "12:10:01"), ("c", "12:40:00")],
        [("late", "12:20:00"), ("c", "12:40:00"), ("d", "12:20:01")],
    ]
    for index, rows in enumerate(arrivals, 1):
        path = os.path.join(folder, f"rc_{index}.jsonl")
        with open(path, "w", encoding="utf-8") as f:
            f.writelines(json.dumps({"id": 1, "meta": {"dt": f"2024-01-01T{t}Z", "id": i}}) + "\n" for i, t in rows)
        os.utime(path, (1_700_000_000 + index, 1_700_000_000 + index))
        query = unique_stream.start_unique_stream(source.edit_stream(spark, bronze), table, f"{table}-checkpoint", state_partitions=1)
        gold_job.run_to_end([query])
        state = query.lastProgress["stateOperators"][0]["numRowsTotal"]
    found = sorted((r.event_id, r.bronze_file, r.ts.strftime("%H:%M:%S")) for r in spark.read.parquet(table).collect())
    assert found == [("a", "rc_1.jsonl", "12:00:10"), ("b", "rc_1.jsonl", "12:10:00"), ("b", "rc_2.jsonl", "12:10:01"), ("c", "rc_2.jsonl", "12:40:00"), ("d", "rc_3.jsonl", "12:20:01")]
    assert state == 2  # what lies before the watermark is forgotten


def test_packed_replay_judges_each_bronze_file_by_itself(spark):
    # Made-up deliveries: two late rows, and an event delivered twice, all read in one micro-batch.
    files = {
        "rc_1": [("a", "12:00:10"), ("b", "12:30:30")],
        "rc_2": [("late", "12:00:20"), ("c", "12:10:20"), ("d", "12:40:00")],
        "rc_3": [("late2", "12:10:30"), ("d", "12:40:00"), ("e", "14:00:00")],
    }
    rows = [(f, i, f"2024-01-01T{t}Z", "p", "T", 1) for f, events in reversed(files.items()) for i, t in events]
    given = spark.createDataFrame(rows, "bronze_file string, meta_id string, meta_dt string, server_name string, title string, rc_id long")
    others = [F.lit(None).cast(f.dataType).alias(f.name) for f in schemas.CHANGE_EVENT if f.name not in given.columns]
    bronze, root = workspace(spark, "bronze-packed"), workspace(spark, "gold-packed")
    replay.write_packed(given.select("*", *others), bronze, 1)
    packed = source.edit_stream(spark, bronze, 1, "packed")
    edits = clock.clocked_edits(packed, f"{root}/clocked", f"{root}/clocked-checkpoint")

    gold_job.run_gold_job(spark, edits, root, f"{root}/_checkpoints", tables=("by_project",), state_partitions=1)
    counted = gold.read_gold(spark, f"{root}/by_project", schemas.BY_PROJECT).collect()
    assert {r.window.start.strftime("%H:%M"): r.edits for r in counted} == {"12:00": 1, "12:10": 1, "12:30": 1, "12:40": 2}

    gold_job.run_to_end([late_rows.start_late_rows(packed, f"{root}/late", f"{root}/late-checkpoint", by_file=True)])
    late = late_rows.read_late_rows(spark, f"{root}/late").collect()
    assert sorted((r.event_id, r.lateness.total_seconds()) for r in late) == [("late", 610), ("late2", 570)]

    gold_job.run_to_end([unique_stream.start_unique_stream(edits, f"{root}/unique", f"{root}/unique-checkpoint", state_partitions=1)])
    found = sorted((r.event_id, r.bronze_file) for r in spark.read.parquet(f"{root}/unique").collect())
    assert found == [("a", "rc_1"), ("b", "rc_1"), ("d", "rc_2"), ("e", "rc_3")]


def test_clock_goes_on_after_a_restart(spark):
    # Made-up edits; each arrival is packed history of several bronze files, read in a run of its own.
    arrivals = [
        [("rc_1", "12:30:00"), ("rc_2", "12:10:00"), ("rc_2", None), ("rc_3", "12:20:00")],
        [("rc_4", "12:00:00"), ("rc_5", "12:50:00"), ("rc_6", "12:40:00")],
    ]
    root = workspace(spark, "clock-restart")
    for index, rows in enumerate(arrivals):
        made = [(f, t and f"2024-01-01T{t}Z") for f, t in rows]
        lines = spark.createDataFrame(made, "bronze_file string, dt string")
        lines.select(F.to_json(F.struct("bronze_file", F.struct("dt").alias("meta")))).coalesce(1).write.mode("append").text(f"{root}/bronze")
        packed = source.edit_stream(spark, f"{root}/bronze", 1, "packed")
        clock.clocked_edits(packed, f"{root}/edits", f"{root}/checkpoint")
    rows = spark.read.option("recursiveFileLookup", True).parquet(f"{root}/edits").collect()
    clocks = sorted((r.bronze_file, r.clock and r.clock.strftime("%H:%M")) for r in rows)
    first = "12:30"
    assert clocks == [("rc_1", None), ("rc_2", first), ("rc_2", first), ("rc_3", first), ("rc_4", first), ("rc_5", first), ("rc_6", "12:50")]
