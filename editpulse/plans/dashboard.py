"""One dashboard refresh over the gold tables.

Reads the four gold folders tolerantly (a table still being written, or not
yet created, shows as empty) and builds the activity chart matrix and the
three ranked tables. Every view is a bounded result (60 windows x projects,
or n rows): the top-n tables plan as TakeOrderedAndProject, so a refresh never
sorts a whole gold table, and only the shown rows reach the driver.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from editpulse import schemas
from editpulse.operators.enrich import read_change_events
from editpulse.operators.ranking import DEFAULT_ROWS, latest_spikes, top_cross_project_pages, top_pages_view
from editpulse.operators.views import project_timeline
from editpulse.plans.batch import backfill_gold
from editpulse.session import workspace
from editpulse.sources.gold import read_gold, union_by_name


def read_gold_tables(spark: SparkSession, gold_root: str) -> dict[str, DataFrame]:
    return {name: read_gold(spark, f"{gold_root}/{name}", schema) for name, schema in schemas.GOLD.items()}


def refresh(spark: SparkSession, gold_root: str, rows: int = DEFAULT_ROWS) -> dict[str, DataFrame]:
    """The chart matrix (long form) and the three tables of one refresh."""
    tables = read_gold_tables(spark, gold_root)
    return {
        "activity_chart": project_timeline(tables["by_project"]),
        "top_pages": top_pages_view(tables["top_pages"], rows),
        "spike_alerts": latest_spikes(tables["spikes_v2"], rows),
        "cross_project_pages": top_cross_project_pages(tables["crosslang_v2"], rows),
    }


def view_rows(views: dict[str, DataFrame]) -> DataFrame:
    """All rows that the views show, as one table: `view` names the view, and
    columns that a view does not have are NULL."""
    named = [df.select(F.lit(name).alias("view"), "*") for name, df in views.items()]
    return union_by_name(named)


def dashboard_refresh_query(spark, folder: str) -> DataFrame:
    """Backfills gold from a folder's change events, then runs one refresh and
    returns what its chart and tables show."""
    root = workspace(spark, "gold")
    backfill_gold(spark, read_change_events(spark, folder), root)
    return view_rows(refresh(spark, root))
