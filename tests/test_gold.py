"""Gold folders: tolerant scan, union by name, range upsert, dashboard views."""

import datetime as dt
import os

import pytest

from editpulse import schemas
from editpulse.operators import ranking, upsert, views
from editpulse.session import workspace
from editpulse.sources import gold

UTC = dt.timezone.utc


def _t(h, m):
    return dt.datetime(2024, 1, 1, h, m, tzinfo=UTC)


def _by_project(spark, rows):
    data = [((_t(h, m), _t(h, m) + dt.timedelta(minutes=1)), p, e, u, b) for h, m, p, e, u, b in rows]
    return spark.createDataFrame(data, schemas.BY_PROJECT)


def _local(path):
    return path[len("file:"):] if path.startswith("file:") else path


def test_missing_and_empty_folders(spark):
    path = workspace(spark, "missing")
    assert gold.read_gold(spark, path).count() == 0
    assert gold.read_gold(spark, path).schema == schemas.BY_PROJECT
    os.makedirs(_local(path))
    assert gold.read_gold(spark, path).count() == 0


def test_unreadable_files_are_skipped(spark):
    path = workspace(spark, "corrupt")
    rows = _by_project(spark, [(12, 0, "a", 2, 1, 0.5), (12, 1, "b", 1, 1, 0.0), (12, 2, None, 3, 0, 1.0)])
    rows.repartition(3).write.parquet(path)
    open(os.path.join(_local(path), "part-9-empty.parquet"), "wb").close()
    with open(os.path.join(_local(path), "part-9-junk.parquet"), "wb") as f:
        f.write(b"not parquet")
    back = gold.read_gold(spark, path)
    assert back.exceptAll(rows).count() == 0 and rows.exceptAll(back).count() == 0


def test_union_by_name_fills_missing_columns(spark):
    a = _by_project(spark, [(12, 0, "a", 2, 1, 0.5)])
    b = _by_project(spark, [(12, 1, "b", 1, 1, 0.0), (12, 1, "b", 1, 1, 0.0)]).select("edits", "project", "window", "unique_pages")
    out = gold.union_by_name([a, b], schemas.BY_PROJECT)
    assert out.columns == [f.name for f in schemas.BY_PROJECT.fields]
    got = sorted((r.project, r.bots_share) for r in out.collect())
    assert got == [("a", 0.5), ("b", None), ("b", None)]


def test_replace_window_range(spark):
    table = workspace(spark, "by-project")
    old = _by_project(spark, [(10, 0, "a", 1, 1, 0.0), (12, 0, "a", 5, 1, 0.0), (12, 5, "gone", 1, 1, 0.0)])
    upsert.write_by_project(old, table)
    fresh = _by_project(spark, [(10, 0, "a", 9, 9, 0.0), (12, 0, "a", 7, 2, 1.0), (12, 1, "new", 1, 1, 0.0)])
    merged = upsert.replace_window_range(spark, table, fresh, _t(11, 0), _t(13, 0), workspace(spark, "staging"))
    got = sorted((r.window.start.hour, r.window.start.minute, r.project, r.edits) for r in merged.collect())
    assert got == [(10, 0, "a", 1), (12, 0, "a", 7), (12, 1, "new", 1)]


def test_replace_range_clears_a_date_left_empty(spark):
    table = workspace(spark, "by-project")
    day2 = dt.datetime(2024, 1, 2, 5, 0, tzinfo=UTC)
    old = _by_project(spark, [(10, 0, "a", 1, 1, 0.0)]).unionByName(
        spark.createDataFrame([((day2, day2 + dt.timedelta(minutes=1)), "b", 4, 1, 0.0)], schemas.BY_PROJECT)
    )
    upsert.write_by_project(old, table)
    fresh = spark.createDataFrame([], schemas.BY_PROJECT)
    merged = upsert.replace_window_range(spark, table, fresh, dt.datetime(2024, 1, 2, tzinfo=UTC), dt.datetime(2024, 1, 3, tzinfo=UTC), workspace(spark, "staging"))
    assert [(r.project, r.edits) for r in merged.collect()] == [("a", 1)]


def test_pivot_and_timeline(spark):
    rows = _by_project(spark, [(12, 0, "a", 2, 1, 0.0), (12, 0, "b", 1, 1, 0.0), (12, 5, "a", 3, 1, 0.0), (12, 5, None, 9, 1, 0.0)])
    pivot = {r.window_start.minute: (r.a, r.b) for r in views.project_pivot(rows).collect()}
    assert pivot == {0: (2, 1), 5: (3, 0)}
    timeline = sorted((r.window_start.minute, r.project, r.edits) for r in views.project_timeline(rows).collect())
    assert timeline == [(0, "a", 2), (0, "b", 1), (5, "a", 3), (5, "b", 0)]


def test_timeline_keeps_latest_windows_only(spark):
    rows = _by_project(spark, [(12 + (m // 60), m % 60, "a", 1, 1, 0.0) for m in range(61)])
    starts = sorted(r.window_start for r in views.project_timeline(rows).collect())
    assert len(starts) == 60 and starts[0].minute == 1


def test_top_list_runs_into_older_windows(spark):
    pages = spark.createDataFrame(
        [
            ((_t(12, 9), _t(12, 19)), "p", "x", 2),
            ((_t(12, 9), _t(12, 19)), "p", "y", 5),
            ((_t(12, 8), _t(12, 18)), "p", "z", 9),
            ((_t(12, 8), _t(12, 18)), "p", "w", 1),
        ],
        schemas.TOP_PAGES,
    )
    got = [(r.page_title, r.edits) for r in ranking.top_pages_view(pages, 10).collect()]
    assert got[:3] == [("y", 5), ("x", 2), ("z", 9)]
    with pytest.raises(ValueError):
        ranking.top_pages_view(pages, 5)


def test_rank_within_window_keeps_ties(spark):
    w = (_t(12, 0), _t(12, 10))
    pages = spark.createDataFrame(
        [(w, "p", "a", 5), (w, "p", "b", 3), (w, "p", "c", 3), (w, "p", "d", 1), (w, None, None, 3)], schemas.TOP_PAGES
    )
    got = sorted((r.page_title or "", r.rank) for r in ranking.top_pages_per_window(pages, n=2).collect())
    assert got == [("", 2), ("a", 1), ("b", 2), ("c", 2)]


def test_chart_matrix_keeps_latest_windows_oldest_first(spark):
    rows = _by_project(spark, [(12 + (m // 60), m % 60, "a", m, 1, 0.0) for m in range(61)] + [(12, 30, "b", 7, 1, 0.0)])
    matrix = views.chart_matrix(rows).collect()
    assert len(matrix) == 60
    assert matrix[0].window_start.minute == 1 and matrix[-1].window_start.hour == 13
    assert [r.b for r in matrix if r.window_start.minute == 30 and r.window_start.hour == 12] == [7]
    assert sum(r.b for r in matrix) == 7
