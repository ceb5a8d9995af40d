"""Hand-built change events for the analytics rules. All rows are made up."""

import datetime as dt

import pytest

from editpulse import schemas
from editpulse.operators import activity, enrich, sliding

UTC = dt.timezone.utc


def _events(spark, rows):
    """rows: (meta_dt, server_name, wiki, title, bot, length_old, length_new)."""
    full = []
    for i, (meta_dt, server, wiki, title, bot, old, new) in enumerate(rows):
        full.append(
            (i, meta_dt, None, f"id-{i}", None, None, server, wiki, title, None, bot, None, "edit", old, new, None, 0, None, None, "rc_f1.jsonl")
        )
    return spark.createDataFrame(full, schemas.CHANGE_EVENT)


def _at(h, m, s=0):
    return f"2024-01-01T{h:02d}:{m:02d}:{s:02d}Z"


def test_enrichment_and_project_activity(spark):
    rows = [
        ("2024-01-01T12:00:00Z", "en.example.org", "enwiki", "A", True, 1000, 1050),
        ("2024-01-01T12:00:30Z", "en.example.org", "enwiki", "A", False, 1050, 1000),
        ("2024-01-01T12:00:59Z", "en.example.org", "enwiki", "B", None, None, 80),
        ("2024-01-01T14:00:10+02:00", "en.example.org", "enwiki", None, False, 5, 5),
        ("2024-01-01T12:01:00Z", None, "enwiki", "A", True, 1, 2),
        ("junk", "en.example.org", "enwiki", "A", True, 1, 2),
    ]
    edits = enrich.enrich(_events(spark, rows))
    assert [r.delta_bytes for r in edits.orderBy("rc_id").collect()] == [50, -50, None, 0, 1, 1]
    assert edits.where("ts IS NULL").count() == 1
    got = {
        (r.window.start.minute, r.project): (r.edits, r.unique_pages, r.bots_share)
        for r in activity.project_activity(edits).collect()
    }
    assert got == {(0, "en.example.org"): (4, 2, 0.25), (1, "enwiki"): (1, 1, 1.0)}


def test_titles_are_not_normalised(spark):
    rows = [(_at(12, 0), "x", "x", t, False, 1, 1) for t in ["Paris", "paris", "Paris ", "Paris_", "Páris", "Pári"]]
    got = activity.project_activity(enrich.enrich(_events(spark, rows))).first()
    assert got.unique_pages == 6


SPIKE_CASES = [
    # project, [(minute, edits)], expected spike at 12:09 as (edits_1m, edits_10m) or None
    ("cold", [(9, 5)], (5, 5)),
    ("small", [(9, 4)], None),
    ("edge", [(0, 8), (9, 2)], (2, 10)),
    ("under", [(0, 9), (9, 2)], None),
    ("burst", [(4, 9), (9, 6)], (6, 15)),
    ("expired", [(-1, 50), (9, 5)], (5, 5)),
]


def test_spike_rule(spark):
    rows = []
    for project, bursts, _ in SPIKE_CASES:
        for minute, n in bursts:
            t = dt.datetime(2024, 1, 1, 12, 0, tzinfo=UTC) + dt.timedelta(minutes=minute)
            rows += [(t.strftime("%Y-%m-%dT%H:%M:%SZ"), project, None, "T", False, 1, 1)] * n
    rows += [(_at(12, 9), None, None, "T", False, 1, 1)] * 5
    got = {(r.window.start.strftime("%H:%M"), r.project): r for r in sliding.spikes(enrich.enrich(_events(spark, rows))).collect()}
    at_nine = {p: (r.edits_1m, r.edits_10m) for (t, p), r in got.items() if t == "12:09"}
    assert at_nine == {p: e for p, _, e in SPIKE_CASES if e is not None}
    assert got[("12:09", "edge")].ratio == 2.0 and got[("12:09", "edge")].score == 1.0
    assert got[("12:09", "cold")].score == pytest.approx(4.5)
    # The earlier bursts are spikes in their own minutes.
    assert len(got) == 8


def test_cross_project_titles(spark):
    rows = [
        (_at(12, 0), "en", None, "Paris", False, 1, 1),
        (_at(12, 0), "en", None, "Paris", False, 1, 1),
        (_at(12, 3), "fr", None, "Paris", False, 1, 1),
        (_at(12, 0), "en", None, "Rome", False, 1, 1),
        (_at(12, 9), "it", None, "Rome", False, 1, 1),
        (_at(12, 0), "en", None, "Oslo", False, 1, 1),
        (_at(12, 10), "no", None, "Oslo", False, 1, 1),
        (_at(12, 0), "de", None, "Bern", False, 1, 1),
        (_at(12, 0), "fr", None, "bern", False, 1, 1),
        (_at(12, 0), "es", None, "Lima", False, 1, 1),
        (_at(12, 0), None, None, "Lima", False, 1, 1),
        (_at(12, 0), "en", None, "Kyiv", False, 1, 1),
        (_at(12, 0), "uk", None, "Kyiv", False, 1, 1),
        (_at(12, 0), None, None, "Kyiv", False, 1, 1),
    ]
    out = sliding.cross_project_pages(enrich.enrich(_events(spark, rows))).collect()
    by_title = {}
    for r in out:
        by_title.setdefault(r.page_title, []).append((r.window.start.strftime("%H:%M"), tuple(r.projects), r.total_edits, r.n_projects))
    assert sorted(by_title) == ["Kyiv", "Paris", "Rome"]
    assert len(by_title["Paris"]) == 7 and all(p == ("en", "fr") and t == 3 for _, p, t, _ in by_title["Paris"])
    assert by_title["Rome"] == [("12:00", ("en", "it"), 2, 2)]
    assert len(by_title["Kyiv"]) == 10 and all(p == ("en", "uk") and t == 3 for _, p, t, _ in by_title["Kyiv"])


def test_page_activity_law(spark, data_root):
    folder = f"{data_root}/odd"
    edits = enrich.enriched_edits(spark, folder)
    total = sliding.page_activity(edits).agg({"edits": "sum"}).first()[0]
    assert total == 10 * edits.where("ts IS NOT NULL").count()
    aligned = sliding.aligned_counts(edits)
    assert aligned.where("edits_1m > edits_10m").count() == 0
    assert aligned.count() == activity.project_activity(edits).where("project IS NOT NULL").count()


def test_aligned_counts_join_plan_agrees(spark, data_root):
    edits = enrich.enriched_edits(spark, f"{data_root}/odd")
    one = sliding.aligned_counts(edits)
    joined = sliding.aligned_counts(edits, method="join")
    assert one.exceptAll(joined).count() == 0 and joined.exceptAll(one).count() == 0
