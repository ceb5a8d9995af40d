"""Feed gaps, title spellings and schema drift. All small rows are made up for the tests."""

import datetime as dt
import json
import random
from collections import Counter

import pytest
from editpulse.operators import delay, feed_gaps, spellings
from tests.compare import assert_same

TIME = dt.datetime(2026, 3, 2, 12)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_reports_match_duckdb(spark, data_root, sf):
    folder = f"{data_root}/{sf}"
    assert_same(feed_gaps.feed_gaps_query(spark, folder), feed_gaps.FEED_GAPS_SQL, folder, ("feed_frames",))
    assert_same(spellings.page_title_spellings_query(spark, folder), spellings.PAGE_TITLE_SPELLINGS_SQL, folder)


def test_gaps_within_and_across_ranges(spark):
    """The same gaps come out whether a range holds one offset, some or all."""
    carried = [0, 1, 2, 5, 6, 9, 10, 30, 30, 31]
    rows = [("a", 0, k, TIME + dt.timedelta(seconds=i)) for i, k in enumerate(carried)] + [("a", 1, 7, TIME), ("b", 0, 3, TIME)]
    offsets = spark.createDataFrame(rows, "topic string, partition long, offset long, received_at timestamp")
    for span in (1, 4, 10, 1000):
        gaps = feed_gaps.feed_gaps(offsets, span).orderBy("first_offset").collect()
        assert [(g.first_offset, g.last_offset, g.missing) for g in gaps] == [(3, 4, 2), (7, 8, 2), (11, 29, 19)]
        assert (gaps[2].before - gaps[0].before, gaps[2].after - gaps[0].before) == (dt.timedelta(seconds=4), dt.timedelta(seconds=5))


def test_ids_that_name_no_offset(spark):
    good = '{"topic":"a","partition":0,"offset":4}'
    ids = [f"[{good}]", f"[{good}] x", good, "", "[]", '["a", {"topic":1,"partition":0,"offset":5}]']
    ids += [f'[{{"topic":"a","partition":0,"offset":{n}}}]' for n in ("6.0", "7e0", '"8"', "-9", "null")]
    blocks = [f"id: {text}\ndata: x" for text in ids] + [f"id: [{good}]\nid: none", "data: x", f"id:[{good},{good.replace('4', '10')}]\r"]
    frames = spark.createDataFrame([(TIME, block) for block in blocks], "received_at timestamp, block string")
    assert sorted(r.offset for r in feed_gaps.carried_offsets(frames).collect()) == [4, 4, 10]


@pytest.mark.parametrize(
    "title, standard",
    [("_old  _bridge ", "Old bridge"), ("étude", "Étude"), ("ßa", "ßa"), ("a\tb", "A\tb"), ("__", ""), ("", ""), ("\U00010428x", "\U00010400x")],
)
def test_standard_titles(title, standard):
    assert spellings.standard_title(title) == standard


def _walk(value, path=()):
    for key, inner in value.items():
        kind = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null", int: "integer", float: "number"}[type(inner)]
        yield (*path, key), kind
        if kind == "object":
            yield from _walk(inner, (*path, key))


def _found(report):
    return {(tuple(r.path), r.json_type): r.n_lines for r in report.collect()}


def _expected(lines):
    counts = Counter()
    for line in lines:
        try:
            record = json.loads(line.removeprefix("\ufeff"))
        except ValueError:
            continue
        if isinstance(record, dict):
            counts.update(_walk(record))
    return counts


def test_delay_percentiles_of_ties_and_unknown_projects(spark):
    """Both percentiles equal a sorted list's, also where one second or one value holds most delays."""
    draw = random.Random(4)
    groups = {"busy": [draw.choice([5, 5, 5, draw.randrange(-3_000_000, 9_000_000)]) for _ in range(400)], None: [7, -1, 7], "one": [-2_500_000]}
    rows = [((TIME, TIME + dt.timedelta(hours=1)), project, micros, micros > 5) for project, found in groups.items() for micros in found]
    delays = spark.createDataFrame(rows, "window struct<start: timestamp, end: timestamp>, project string, delay long, late boolean")
    got = {r.project: r for r in delay.summarise_delays(delays).collect()}
    assert got.keys() == groups.keys()
    for project, found in groups.items():
        found.sort()
        at = lambda percent: found[-(-percent * len(found) // 100) - 1] / 1e6
        row = got[project]
        assert (row.edits, row.median_delay, row.p99_delay, row.max_delay) == (len(found), at(50), at(99), found[-1] / 1e6)
        assert row.late_edits == sum(micros > 5 for micros in found)
