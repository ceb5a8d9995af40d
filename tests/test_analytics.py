import pytest

from editpulse.operators import activity, deliveries, enrich, ranking, sliding, views
from tests.compare import assert_same

CHECKS = [
    (enrich.enriched_edits, enrich.ENRICHED_EDITS_SQL),
    (activity.project_activity_query, activity.PROJECT_ACTIVITY_SQL),
    (sliding.page_activity_query, sliding.PAGE_ACTIVITY_SQL),
    (sliding.project_sliding_counts_query, sliding.PROJECT_SLIDING_COUNTS_SQL),
    (sliding.aligned_counts_query, sliding.ALIGNED_COUNTS_SQL),
    (sliding.spikes_query, sliding.SPIKES_SQL),
    (sliding.spikes_hourly_query, sliding.SPIKES_HOURLY_SQL),
    (sliding.cross_project_pages_query, sliding.CROSS_PROJECT_PAGES_SQL),
]


@pytest.mark.parametrize("query,sql", CHECKS, ids=[q.__name__ for q, _ in CHECKS])
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_matches_duckdb(spark, data_root, sf, query, sql):
    folder = f"{data_root}/{sf}"
    assert_same(query(spark, folder), sql, folder)


VIEW_CHECKS = [
    (ranking.top_pages_per_window_query, ranking.TOP_PAGES_PER_WINDOW_SQL),
    (ranking.top_pages_view_query, ranking.TOP_PAGES_VIEW_SQL),
    (ranking.latest_spikes_query, ranking.LATEST_SPIKES_SQL),
    (ranking.top_cross_project_pages_query, ranking.TOP_CROSS_PROJECT_PAGES_SQL),
    (views.project_timeline_query, views.PROJECT_TIMELINE_SQL),
    (views.gold_row_counts_query, views.GOLD_ROW_COUNTS_SQL),
    (deliveries.repeated_deliveries_query, deliveries.REPEATED_DELIVERIES_SQL),
]


@pytest.mark.parametrize("query,sql", VIEW_CHECKS, ids=[q.__name__ for q, _ in VIEW_CHECKS])
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_views_match_duckdb(spark, data_root, sf, query, sql):
    folder = f"{data_root}/{sf}"
    assert_same(query(spark, folder), sql, folder)
