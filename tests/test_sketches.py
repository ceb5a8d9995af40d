"""Reports from summaries against exact counts."""

from collections import Counter, defaultdict

import pytest

from editpulse.operators import sketches
from editpulse.operators.enrich import analytic_edits


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def test_rolled_up_hours_and_days(spark, folder):
    edits, bots, pages = Counter(), Counter(), defaultdict(set)
    rows = analytic_edits(spark, folder).where("ts IS NOT NULL").selectExpr("unix_seconds(ts) AS t", "project", "page_title", "bot")
    for r in rows.collect():
        for size in (3600, 86400):
            key = r.t // size * size, size, r.project
            edits[key] += 1
            bots[key] += bool(r.bot)
            pages[key] |= {r.page_title} - {None}
    got = sketches.project_activity_rollup_query(spark, folder).selectExpr("unix_seconds(window.start) AS a", "unix_seconds(window.end) AS b", "*").collect()
    assert {(r.a, r.b - r.a, r.project): r.edits for r in got} == edits and len(got) == len(edits)
    errors = []
    for r in got:
        key = r.a, r.b - r.a, r.project
        exact = len(pages[key])
        assert r.bots_share == bots[key] / edits[key] and abs(r.unique_pages - exact) <= max(2, 0.25 * exact)
        errors += [abs(r.unique_pages - exact) / exact] if exact else []
    assert sum(errors) / len(errors) <= 0.05


def test_frequent_pages(spark, folder):
    total, count = Counter(), Counter()
    for r in analytic_edits(spark, folder).select("project", "page_title").collect():
        total[r.project] += 1
        count[r.project, r.page_title] += r.page_title is not None
    got = {(r.project, r.page_title): r for r in sketches.frequent_pages_query(spark, folder).collect()}
    assert {key for key, n in count.items() if n and n >= 0.01 * total[key[0]]} <= set(got)
    for key, r in got.items():
        assert r.project_edits == total[key[0]] and count[key] >= 0.005 * total[key[0]]
        assert abs(r.edits - count[key]) <= 0.005 * total[key[0]]
