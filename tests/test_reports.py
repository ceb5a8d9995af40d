"""Hourly reports, edit sessions, strict gold reads and JSON edge cases."""

import datetime as dt
import glob
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from editpulse import schemas
from editpulse.functions.json import is_json_object, with_parsed_json
from editpulse.operators import enrich, hourly, sessions, upsert
from editpulse.plans import dashboard
from editpulse.sources import silver
from tests.compare import assert_same

UTC = dt.timezone.utc


def _edits(spark, folder):
    rows = enrich.enrich(enrich.read_change_events(spark, folder), "user").where("ts is not null")
    return [(r.t, r.project, r.page_title, r.user, r.bot) for r in rows.withColumn("t", F.unix_micros("ts")).collect()]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_byte_deltas_match_duckdb(spark, data_root, sf):
    assert_same(hourly.byte_delta_summary_query(spark, f"{data_root}/{sf}"), hourly.BYTE_DELTA_SUMMARY_SQL, f"{data_root}/{sf}")


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_bot_activity_counts_every_row(spark, data_root, sf):
    folder, total, bots = f"{data_root}/{sf}", Counter(), defaultdict(Counter)
    for t, project, _, user, bot in _edits(spark, folder):
        key = t // 3_600_000_000, project
        total[key] += 1
        if bot:
            bots[key][user] += 1
    got = hourly.bot_activity_query(spark, folder).withColumn("hour", F.unix_micros("window.start")).collect()
    assert len(got) == len(total)
    for r in got:
        key = r.hour // 3_600_000_000, r.project
        known = {user: n for user, n in bots[key].items() if user is not None}
        busiest = {(u, n) for u, n in known.items() if sum(m > n for m in known.values()) < 3}
        assert (r.edits, r.bot_edits, {tuple(b) for b in r.busiest_bots}) == (total[key], bots[key].total(), busiest)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_sessions_match_a_walk_over_each_page(spark, data_root, sf):
    folder, pages, gap = f"{data_root}/{sf}", defaultdict(list), 600_000_000
    for t, project, title, user, _ in _edits(spark, folder):
        pages[project, title].append((t, user))
    want = Counter()
    for page, edits in pages.items():
        run = []
        for t, user in sorted(edits, key=lambda e: e[0]) + [(1 << 62, None)]:
            if run and t - run[-1][0] > gap:
                want[(*page, run[0][0], run[-1][0] + gap, len(run), len({u for _, u in run} - {None}))] += 1
                run = []
            run.append((t, user))
    got = sessions.page_edit_sessions_query(spark, folder).select(
        "project", "page_title", F.unix_micros("window.start"), F.unix_micros("window.end"), "edits", "users"
    )
    assert Counter(map(tuple, got.collect())) == want


def test_a_pause_of_exactly_the_gap_stays_in_the_session(spark):
    at = lambda minute: dt.datetime(2026, 1, 1, 0, minute, tzinfo=UTC)
    edits = spark.createDataFrame([(at(0), "p", "t", "a"), (at(10), "p", "t", "a"), (at(21), "p", "t", None)], "ts timestamp, project string, page_title string, user string")
    assert sorted((r.edits, r.users) for r in sessions.page_edit_sessions(edits).collect()) == [(1, 0), (2, 1)]


def test_upsert_stops_at_an_unreadable_file(spark, scratch):
    at = lambda hour: dt.datetime(2026, 1, 1, hour, tzinfo=UTC)
    rows = spark.createDataFrame([((at(h), at(h + 1)), "p", h, 1, 0.0) for h in range(4)], schemas.BY_PROJECT)
    table = f"{scratch}/table"
    upsert.write_by_project(rows.repartition(2), table)
    with open(f"{table}/window_date=2026-01-01/part-9.parquet", "wb") as broken:  # made-up damage
        broken.write(b"no parquet here")
    before = sorted(glob.glob(f"{table}/**/*.parquet", recursive=True))
    with pytest.raises(Exception):
        upsert.replace_window_range(spark, table, rows, at(1), at(2), f"{scratch}/staging")
    assert sorted(glob.glob(f"{table}/**/*.parquet", recursive=True)) == before


@pytest.mark.parametrize(
    "text, good",
    [('{"type":"edit","x":1,"x":2}', True), ('{"type":"edit"}] [1', False), ('{"a":1}} x', False), ('{"a":1} x', False), (' {"a":[1]} ', True), ("[1]", False)],
)
def test_exactly_one_json_object(spark, text, good):
    parsed = with_parsed_json(spark.createDataFrame([(text,)], "text string"), "text")
    assert bool(parsed.select(is_json_object(F.col("text"), F.col("_json"))).first()[0]) is good


def test_silver_files_follow_dates_not_tasks(spark, data_root, scratch):
    edits = enrich.enriched_edits(spark, f"{data_root}/sf0.01").repartition(20)
    silver.write_silver(edits, f"{scratch}/silver")
    dates = glob.glob(f"{scratch}/silver/event_date=*")
    assert len(glob.glob(f"{scratch}/silver/*/*.parquet")) <= 2 * len(dates)


def test_dashboard_shows_rows_of_all_views(spark, data_root):
    shown = dashboard.dashboard_refresh_query(spark, f"{data_root}/sf0.001")
    counts = dict(shown.groupBy("view").count().collect())
    assert set(counts) >= {"activity_chart", "top_pages", "cross_project_pages"} and counts["top_pages"] == 30
    assert shown.where("view = 'top_pages' and (edits is null or page_title is null and project is null)").isEmpty()
