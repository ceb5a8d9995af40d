"""Gaps in the feed: runs of offsets that no captured frame carries.

The id of a frame lists the feed offsets it stands for. Offsets missing between
others were lost, mostly at a reconnect.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from editpulse.functions.json import is_one_value, with_parsed_json
from editpulse.functions.sse import frame_fields
from editpulse.operators.ingest import read_frames

#: Offsets that one sort looks at together.
RANGE = 1 << 20


def carried_offsets(frames: DataFrame) -> DataFrame:
    """(topic, partition, offset, received_at) for each offset that a frame's last id names.

    Ids that are no JSON array and elements without a text topic and whole
    numbers of 0 or more as partition and offset are passed over.
    """
    ids = F.filter(frame_fields(F.col("block")), lambda f: f["field"] == "id")
    named = frames.select("received_at", F.try_element_at(ids, F.lit(-1))["value"].alias("id")).where("id IS NOT NULL")
    parsed = with_parsed_json(named, "id").where(is_one_value(F.col("id"), F.col("_json")))
    elements = parsed.select("received_at", F.explode(F.try_variant_get("_json", "$[0]", "array<variant>")).alias("element"))

    def field(name: str, kind: str):
        value = F.variant_get("element", f"$.{name}", "variant")
        return F.when(F.schema_of_variant(value) == kind.upper(), F.try_variant_get(value, "$", kind)).alias(name)

    return elements.select(field("topic", "string"), field("partition", "bigint"), field("offset", "bigint"), "received_at").where(
        "topic IS NOT NULL AND partition >= 0 AND offset >= 0"
    )


def feed_gaps(offsets: DataFrame, span: int = RANGE) -> DataFrame:
    """One row per gap: its first and last missing offset, their number, and when the frames around it came.

    Neighbours are found within ranges of span offsets, so a busy topic is spread over
    many tasks; only the first and last offset of each range are compared
    across ranges.
    """
    place = ["topic", "partition"]
    ranged = offsets.withColumn("range", F.expr(f"offset div {span}")).repartition(*place, "range")
    seen = ranged.groupBy(*place, "range", "offset").agg(F.min("received_at").alias("at"))
    within = Window.partitionBy(*place, "range").orderBy("offset")
    carried = F.struct("offset", "at")
    paired = seen.select(
        *place, carried.alias("here"), F.lead(carried).over(within).alias("next"), F.lag("offset").over(within).isNull().alias("first")
    )
    # A range of one offset is both its first and its last.
    kept = paired.where("first OR next IS NULL OR next.offset > here.offset + 1")
    across = Window.partitionBy(*place).orderBy("here.offset")
    return (
        kept.withColumn("next", F.coalesce("next", F.lead("here").over(across)))
        .where("next.offset > here.offset + 1")
        .select(
            *place,
            (F.col("here.offset") + 1).alias("first_offset"),
            (F.col("next.offset") - 1).alias("last_offset"),
            (F.col("next.offset") - F.col("here.offset") - 1).alias("missing"),
            F.col("here.at").alias("before"),
            F.col("next.at").alias("after"),
        )
    )


def feed_gaps_query(spark, folder: str) -> DataFrame:
    return feed_gaps(carried_offsets(read_frames(spark, folder)))


FEED_GAPS_SQL = r"""
WITH ids AS (
  SELECT received_at,
         regexp_replace(list_filter(string_split(block, chr(10)), lambda l: regexp_matches(l, '^id(:|\r?$)'))[-1], '^id:? ?|\r$', '', 'g') AS id
  FROM feed_frames
),
elements AS (
  SELECT received_at, unnest(CASE WHEN json_valid(id) AND json_type(id) = 'ARRAY' THEN json_extract(id, '$[*]') END) AS e FROM ids
),
offsets AS (
  SELECT e->>'$.topic' AS topic, CAST(e->>'$.partition' AS BIGINT) AS partition, CAST(e->>'$.offset' AS BIGINT) AS place, min(received_at) AS seen
  FROM elements
  WHERE json_type(e, '$.topic') = 'VARCHAR' AND json_type(e, '$.partition') = 'UBIGINT' AND json_type(e, '$.offset') = 'UBIGINT'
  GROUP BY ALL
),
pairs AS (
  SELECT *, lead(place) OVER w AS next_place, lead(seen) OVER w AS next_seen FROM offsets WINDOW w AS (PARTITION BY topic, partition ORDER BY place)
)
SELECT topic, partition, place + 1 AS first_offset, next_place - 1 AS last_offset, next_place - place - 1 AS missing, seen AS before, next_seen AS after
FROM pairs WHERE next_place > place + 1
"""
