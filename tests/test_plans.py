"""Physical plans: no Python evaluation anywhere, pruned scans, bounded top-N."""

import pytest

from editpulse.operators import activity, deliveries, enrich, ingest, ranking, sliding, views
from editpulse.sources import bronze_queries

BATCH_QUERIES = [
    enrich.enriched_edits,
    activity.project_activity_query,
    activity.project_activity_approx_query,
    sliding.page_activity_query,
    sliding.project_sliding_counts_query,
    sliding.aligned_counts_query,
    sliding.spikes_query,
    sliding.spikes_hourly_query,
    sliding.cross_project_pages_query,
    ranking.top_pages_per_window_query,
    ranking.top_pages_view_query,
    ranking.latest_spikes_query,
    ranking.top_cross_project_pages_query,
    views.project_timeline_query,
    views.gold_row_counts_query,
    deliveries.repeated_deliveries_query,
    ingest.feed_frame_scan_query,
    ingest.article_edits_query,
    bronze_queries.bronze_scan_query,
    bronze_queries.bronze_quality_report_query,
]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", BATCH_QUERIES, ids=[q.__name__ for q in BATCH_QUERIES])
def test_no_python_evaluation(spark, data_root, query):
    plan = _plan(query(spark, f"{data_root}/sf0.001"))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in plan


@pytest.mark.parametrize("query", [ranking.top_pages_view_query, ranking.latest_spikes_query, ranking.top_cross_project_pages_query])
def test_top_n_is_bounded(spark, data_root, query):
    assert "TakeOrderedAndProject" in _plan(query(spark, f"{data_root}/sf0.001"))


def test_scan_reads_only_needed_columns(spark, data_root):
    plan = _plan(activity.project_activity_query(spark, f"{data_root}/sf0.001"))
    schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert schema.startswith("struct<meta_dt:string,server_name:string,wiki:string,title:string,bot:boolean>")


def test_partial_aggregation_before_shuffle(spark, data_root):
    plan = _plan(sliding.page_activity_query(spark, f"{data_root}/sf0.001"))
    assert "partial_count" in plan
    assert plan.index("Exchange") < plan.index("partial_count")


def test_pages_are_counted_before_they_are_copied_into_windows(spark, data_root):
    plan = _plan(sliding.page_activity_query(spark, f"{data_root}/sf0.001"))
    assert plan.index("Expand") < plan.index("HashAggregate")
