"""Feed delays, spike causes, quarantined lines and unique events against plain recounts."""

import datetime as dt
import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from editpulse.operators import causes, delay, enrich, ingest, recount, sliding
from editpulse.plans import quarantine, unique_silver
from editpulse.sources import bronze, bronze_queries, silver

UTC = dt.timezone.utc
SETS = pytest.mark.parametrize("sf", ["sf0.01", "odd"])


@SETS
def test_feed_delays(spark, data_root, sf):
    folder, groups = f"{data_root}/{sf}", defaultdict(list)
    kept = bronze.parse_bronze(ingest.kept_payloads(ingest.read_frames(spark, folder), "received_at"))
    timed = enrich.enrich_bronze(kept).where("ts is not null")
    for r in timed.select(F.unix_micros("received_at").alias("at"), F.unix_micros("ts").alias("ts"), "project").collect():
        groups[r["at"] // 3_600_000_000, r.project].append(r["at"] - r.ts)
    want = {}
    for key, delays in groups.items():
        delays.sort()
        reached = lambda percent: delays[math.ceil(percent * len(delays) / 100) - 1] / 1e6
        want[key] = (len(delays), reached(50), reached(99), delays[-1] / 1e6, sum(d > 1_200_000_000 for d in delays))
    got = delay.feed_delay_query(spark, folder).withColumn("hour", F.unix_micros("window.start")).collect()
    assert {(r.hour // 3_600_000_000, r.project): tuple(r)[2:7] for r in got} == want and len(got) == len(want) > 0


@SETS
def test_spike_causes(spark, data_root, sf):
    folder, behind = f"{data_root}/{sf}", defaultdict(list)
    edits = enrich.enrich(enrich.read_change_events(spark, folder), "user")
    for r in edits.where("ts is not null").withColumn("minute", F.unix_micros("ts")).collect():
        behind[r.minute // 60_000_000, r.project].append(r)

    def top(values):
        counts = Counter(v for v in values if v is not None)
        most = max(counts.values(), default=0)
        return len(counts), {v for v, n in counts.items() if n == most}, most

    minute = (F.unix_micros("window.start") / 60_000_000).cast("long").alias("minute")
    found = sliding.spikes_query(spark, folder).select(minute, "project", "edits_1m").collect()
    got = {(r.minute, r.project): r for r in causes.spike_causes_query(spark, folder).select("*", minute).collect()}
    assert len(got) == len(found) > 0
    for spike in found:
        r, rows = got[spike.minute, spike.project], behind[spike.minute, spike.project]
        assert r.edits_1m == spike.edits_1m == len(rows) and r.bot_edits == sum(bool(e.bot) for e in rows)
        assert (r.pages, set(r.top_pages), r.top_page_edits) == top(e.page_title for e in rows)
        assert (r.users, set(r.top_users), r.top_user_edits) == top(e.user for e in rows)


@SETS
def test_quarantine_agrees_with_the_quality_report(spark, data_root, scratch, sf):
    folder = f"{data_root}/{sf}"
    lines = bronze_queries.read_bronze_lines(spark, folder)
    quarantine.load_or_quarantine(lines, f"{scratch}/silver", f"{scratch}/aside")
    aside = spark.read.parquet(f"{scratch}/aside")
    counts = Counter((r.file_name, r.reason) for r in aside.collect())
    report = bronze.quality_report(lines).collect()
    for r in report:
        assert (counts[r.file_name, "malformed"], counts[r.file_name, "bad_time"]) == (r.n_malformed, r.n_bad_time)
    loaded = silver.read_silver(spark, f"{scratch}/silver")
    assert loaded.count() + aside.count() == sum(r.n_lines for r in report)
    assert loaded.where("ts is null").isEmpty()
    assert aside.join(lines, ["file_name", "line_no", "value"], "left_anti").isEmpty()


@SETS
def test_each_event_is_stored_once(spark, data_root, scratch, sf):
    folder = f"{data_root}/{sf}"
    edits = enrich.enriched_edits(spark, folder)
    once = unique_silver.silver_unique_edits_query(spark, folder)
    firsts = {}
    for r in edits.collect():
        if r.event_id not in firsts or r.bronze_file < firsts[r.event_id]:
            firsts[r.event_id] = r.bronze_file
    assert Counter((r.event_id, r.bronze_file) for r in once.collect()) == Counter(firsts.items())
    assert once.drop("event_date").exceptAll(edits).isEmpty()
    unique_silver.add_new_events(edits, f"{scratch}/silver")
    unique_silver.add_new_events(edits, f"{scratch}/silver")
    in_one_run = silver.read_silver(spark, f"{scratch}/silver")
    assert in_one_run.exceptAll(once).isEmpty() and once.exceptAll(in_one_run).isEmpty()


def test_late_data_audit(spark):
    at = lambda minute: dt.datetime(2026, 1, 1, 0, minute, tzinfo=UTC)
    table = lambda rows: spark.createDataFrame(
        [((at(m), at(m + 1)), project, edits) for m, project, edits in rows],
        "window struct<start: timestamp, end: timestamp>, project string, edits long",
    )
    whole = table([(0, "a", 5), (0, None, 3), (1, "a", 2), (9, "a", 4)])
    written = table([(0, "a", 5), (0, None, 1)])
    rows = recount.late_data_audit(whole, written, F.lit(at(9))).collect()
    assert sorted(tuple(r)[2:] for r in rows) == [(2, 0, 2, False), (3, 1, 2, False), (4, 0, 4, True)]
