"""A silver table that holds each change event once.

The feed delivers some events again, which every count over plain silver counts
again. Here the first delivery stays, however late the others come.
"""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from editpulse.operators.enrich import enrich, read_change_events
from editpulse.session import workspace
from editpulse.sources.gold import is_missing_path
from editpulse.sources.silver import read_silver, write_silver


def first_deliveries(edits: DataFrame) -> DataFrame:
    """Of each event_id, the row in the smallest bronze_file."""
    rest = [name for name in edits.columns if name not in ("event_id", "bronze_file")]
    return (
        edits.groupBy("event_id")
        .agg(F.min(F.struct("bronze_file", *rest)).alias("first"))
        .select("event_id", "first.*")
        .select(*edits.columns)
    )


def add_new_events(edits: DataFrame, silver_path: str) -> None:
    """Appends the events that the table does not hold yet.

    Bronze files are loaded in order of their names, in one run or several; a
    file loaded again adds nothing. Of the stored table only event_id is read.
    """
    new = first_deliveries(edits)
    try:
        known = read_silver(edits.sparkSession, silver_path).select("event_id")
        new = new.join(known, "event_id", "left_anti")
    except AnalysisException as error:
        if not is_missing_path(error):
            raise
    write_silver(new, silver_path)


def silver_unique_edits_query(spark, folder: str) -> DataFrame:
    """The change events loaded in two runs: the earlier half of the files, then all of them."""
    edits = enrich(read_change_events(spark, folder))
    # Ranks stay where the sort puts the names; a limit with an offset would gather half of them in one place.
    files = edits.select("bronze_file").distinct().orderBy("bronze_file").rdd.zipWithIndex()
    half = files.count() // 2
    middle = files.filter(lambda row: row[1] == half).map(lambda row: row[0][0]).collect()
    path = workspace(spark, "silver-unique")
    add_new_events(edits.where(F.col("bronze_file") < F.lit(middle[0] if middle else None)), path)
    add_new_events(edits, path)
    return read_silver(spark, path)
