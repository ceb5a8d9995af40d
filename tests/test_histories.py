"""Subtotals, page histories and edits after spikes, against DuckDB and on made-up rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from editpulse.operators import after_spikes, histories, ranking, subtotals
from tests.compare import assert_same

CHECKS = [
    (subtotals.activity_subtotals_query, subtotals.ACTIVITY_SUBTOTALS_SQL),
    (histories.page_histories_query, histories.PAGE_HISTORIES_SQL),
    (after_spikes.edits_after_spikes_query, after_spikes.EDITS_AFTER_SPIKES_SQL),
]


@pytest.mark.parametrize("query,sql", CHECKS, ids=[q.__name__ for q, _ in CHECKS])
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_matches_duckdb(spark, data_root, sf, query, sql):
    assert_same(query(spark, f"{data_root}/{sf}"), sql, f"{data_root}/{sf}")


def test_long_and_branching_histories(spark):
    links = [("a", k, k - 1 if k > 1 else None) for k in range(1, 301)]
    links += [("a", 900, 300), ("a", 901, 300), ("b", 5, 4), ("b", 6, 5)]
    rows = histories.page_histories(spark.createDataFrame(links, "project string, revision long, previous long")).collect()
    found = {(r.project, r.revision): tuple(r)[2:] for r in rows}
    assert len(found) == len(rows) == len(links)
    assert all(found["a", k] == (1, k, False) for k in range(1, 301))
    assert found["a", 900] == found["a", 901] == (1, 301, False)
    assert found["b", 5] == (5, 1, True) and found["b", 6] == (5, 2, False)


def test_latest_spike_may_lie_hours_back(spark):
    at = lambda hour, minute, second=0: dt.datetime(2024, 1, 1, hour, minute, second, tzinfo=dt.timezone.utc)
    edits = [("x", at(1, 0, 30), "P"), ("y", at(1, 1), "P"), ("z", at(9, 0), "Q"), ("early", at(0, 59), "P"), ("none", None, "P")]
    edits = spark.createDataFrame([(i, "f", t, "p", title) for i, t, title in edits], "event_id string, bronze_file string, ts timestamp, project string, page_title string")
    spike = spark.createDataFrame([("p", 2.5, at(1, 0), at(1, 1))], "project string, ratio double, start timestamp, end timestamp")
    spike = spike.select("project", "ratio", F.struct("start", "end").alias("window"))
    rows = {r.event_id: (r.seconds_since, r.on_spike_page) for r in after_spikes.edits_after_spikes(edits, spike).collect()}
    assert rows == {"x": (None, None), "y": (0.0, True), "z": (8 * 3600 - 60.0, False), "early": (None, None), "none": (None, None)}


def test_views_leave_out_columns_that_a_table_lacks(spark):
    table = spark.sql("SELECT named_struct('start', timestamp'2024-01-01', 'end', timestamp'2024-01-01 00:10') AS window, 'p' AS project, 3L AS edits, 'T' AS page_title")
    assert ranking.guarded_select(table, ["project", "missing", "edits"]).columns == ["project", "edits"]
    no_projects = table.withColumnRenamed("edits", "total_edits").drop("project")
    assert ranking.top_cross_project_pages(no_projects).columns == ["window_start", "page_title", "total_edits"]
