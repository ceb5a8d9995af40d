"""Feed ingest: captured event-stream frames -> article-edit payloads.

Each stage is a projection or filter over the frames table, so the whole chain
is one narrow, fully parallel stage with no shuffle. Frames that fail a test
are dropped silently, with no side output, as the feed client does.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from editpulse.functions.json import is_json_object, is_one_value, numerically_zero_or_absent, string_field, with_parsed_json
from editpulse.functions.sse import frame_data, frame_event, frame_fields
from editpulse.sources.tables import read_table

# Change types kept for the bronze layer: page edits and page creations.
ARTICLE_TYPES = ("edit", "new")


def frame_scan(frames: DataFrame, *keep: str) -> DataFrame:
    """(frame_seq, block) -> (frame_seq, event, data) and the columns in keep.

    The block's lines are split and parsed once per frame and attached by a
    one-element generator, so filters on event or data downstream read the
    parsed lines instead of re-splitting the block."""
    fields = F.inline(F.array(F.struct(frame_fields(F.col("block")).alias("_fields"))))
    named = F.inline(
        F.array(F.struct(frame_event(F.col("_fields")).alias("event"), frame_data(F.col("_fields")).alias("data")))
    )
    return frames.select("frame_seq", *keep, fields).select("frame_seq", *keep, named)


def messages(scanned: DataFrame, *keep: str) -> DataFrame:
    """Keeps 'message' frames (case-sensitive) whose data is not empty."""
    return scanned.where((F.col("event") == "message") & (F.col("data") != "")).select("frame_seq", *keep, "data")


def payloads(message_rows: DataFrame) -> DataFrame:
    """Keeps data that is exactly one valid JSON value (any kind of value)."""
    parsed = with_parsed_json(message_rows, "data")
    return parsed.where(is_one_value(F.col("data"), F.col("_json"))).drop("_json")


def article_filter(data: str = "data", parsed: str = "_json", types=ARTICLE_TYPES):
    """Predicate over a row with its parsed payload (see with_parsed_json): the
    payload is a JSON object whose `type` is one of `types` and whose
    `namespace` is absent or numerically 0."""
    value = F.col(parsed)
    return (
        is_json_object(F.col(data), value)
        & string_field(value, "type").isin(*types)
        & numerically_zero_or_absent(value, "namespace")
    )


def article_edits(message_rows: DataFrame) -> DataFrame:
    """Keeps payloads describing edits or new pages in the article namespace."""
    return with_parsed_json(message_rows, "data").where(article_filter()).drop("_json")


def bronze_value(data) -> F.Column:
    """The payload as one bronze line: every CR and LF removed. Both are JSON
    white space outside strings and cannot occur raw inside them, so the line
    parses to the same object."""
    return F.translate(data, "\r\n", "")


def kept_payloads(frames: DataFrame, *keep: str) -> DataFrame:
    """(frame_seq, value) and the columns in keep: the bronze line of every kept frame, repeats kept."""
    kept = article_edits(messages(frame_scan(frames, *keep), *keep))
    return kept.select("frame_seq", *keep, bronze_value(F.col("data")).alias("value"))


def read_frames(spark, folder: str) -> DataFrame:
    return read_table(spark, folder, "feed_frames")


def feed_frame_scan_query(spark, folder: str) -> DataFrame:
    return frame_scan(read_frames(spark, folder))


def feed_messages_query(spark, folder: str) -> DataFrame:
    return messages(frame_scan(read_frames(spark, folder)))


def feed_payloads_query(spark, folder: str) -> DataFrame:
    return payloads(messages(frame_scan(read_frames(spark, folder))))


def article_edits_query(spark, folder: str) -> DataFrame:
    return article_edits(messages(frame_scan(read_frames(spark, folder))))


# ---------------------------------------------------------------------------
# DuckDB statements of the frame scan and the message filter, used by the tests.

FEED_FRAME_SCAN_SQL = r"""
WITH lines AS (
  SELECT frame_seq,
         list_transform(string_split(block, chr(10)),
                        lambda l: CASE WHEN suffix(l, chr(13)) THEN l[1:length(l) - 1] ELSE l END) AS ls
  FROM feed_frames
),
fields AS (
  SELECT frame_seq,
         list_transform(list_filter(ls, lambda l: NOT starts_with(l, ':')),
           lambda l: CASE WHEN strpos(l, ':') > 0
                     THEN {'f': l[1:strpos(l, ':') - 1],
                           'v': CASE WHEN l[strpos(l, ':') + 1:strpos(l, ':') + 1] = ' '
                                     THEN l[strpos(l, ':') + 2:] ELSE l[strpos(l, ':') + 1:] END}
                     ELSE {'f': l, 'v': ''} END) AS fs
  FROM lines
)
SELECT frame_seq,
       coalesce(list_filter(fs, lambda x: x.f = 'event')[-1].v, 'message') AS event,
       array_to_string(list_transform(list_filter(fs, lambda x: x.f = 'data'), lambda x: x.v), chr(10)) AS data
FROM fields
"""

FEED_MESSAGES_SQL = f"""
SELECT frame_seq, data FROM ({FEED_FRAME_SCAN_SQL}) WHERE event = 'message' AND data <> ''
"""
