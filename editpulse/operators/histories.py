"""Page histories: each revision linked to the one it continues, back to the first.

Links go by revision numbers, not titles, so a history survives renames.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from editpulse.operators.enrich import project_key, read_change_events
from editpulse.session import stored


def revision_links(change_events: DataFrame) -> DataFrame:
    """(project, revision, previous): previous is the largest smaller revision that its deliveries name."""
    known = change_events.select(
        project_key(F.col("server_name"), F.col("wiki")).alias("project"), F.col("revision_new").alias("revision"), "revision_old"
    ).where("project IS NOT NULL AND revision IS NOT NULL")
    older = F.when(F.col("revision_old") < F.col("revision"), F.col("revision_old"))
    return known.groupBy("project", "revision").agg(F.max(older).alias("previous"))


def page_histories(links: DataFrame) -> DataFrame:
    """project, revision, first_revision, position (from 1) and previous_missing for each link.

    Every revision points some steps back. In each round it takes over the
    pointer of the revision it points to, which doubles the steps, so the number
    of rounds grows with the logarithm of the longest history. Revisions that
    have reached the first one leave the rounds; only their count reaches the
    driver.
    """
    links = stored(links, "revision-links")
    before = links.select("project", F.col("revision").alias("previous"), F.lit(True).alias("found"))
    start = links.join(before, ["project", "previous"], "left").select(
        "project",
        "revision",
        F.when(F.col("found"), F.col("previous")).otherwise(F.col("revision")).alias("back"),
        F.when(F.col("found"), 1).otherwise(0).cast("long").alias("steps"),
        F.col("found").isNull().alias("done"),
        (F.col("found").isNull() & F.col("previous").isNotNull()).alias("previous_missing"),
    )
    pointers = stored(start, "revision-pointers")
    while not pointers.where("NOT done").isEmpty():
        ahead = pointers.select("project", F.col("revision").alias("back"), F.col("back").alias("further"), F.col("steps").alias("more"), F.col("done").alias("ends"))
        moved = (
            pointers.where("NOT done")
            .join(ahead, ["project", "back"])
            .select("project", "revision", F.col("further").alias("back"), (F.col("steps") + F.col("more")).alias("steps"), F.col("ends").alias("done"), "previous_missing")
        )
        pointers = stored(pointers.where("done").unionByName(moved), "revision-pointers")
    return pointers.select("project", "revision", F.col("back").alias("first_revision"), (F.col("steps") + 1).alias("position"), "previous_missing")


def page_histories_query(spark, folder: str) -> DataFrame:
    return page_histories(revision_links(read_change_events(spark, folder)))


PAGE_HISTORIES_SQL = """
WITH RECURSIVE links AS (
  SELECT coalesce(server_name, wiki) AS project, revision_new AS revision,
         max(revision_old) FILTER (WHERE revision_old < revision_new) AS previous
  FROM change_events WHERE coalesce(server_name, wiki) IS NOT NULL AND revision_new IS NOT NULL GROUP BY ALL
),
walk AS (
  SELECT project, revision, revision AS first_revision, CAST(1 AS BIGINT) AS position, previous IS NOT NULL AS previous_missing
  FROM links l WHERE NOT EXISTS (FROM links p WHERE p.project = l.project AND p.revision = l.previous)
  UNION ALL
  SELECT l.project, l.revision, w.first_revision, w.position + 1, false
  FROM walk w JOIN links l ON l.project = w.project AND l.previous = w.revision
)
SELECT * FROM walk
"""
