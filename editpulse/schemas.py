"""Schemas of the bronze, enriched and gold data."""

from pyspark.sql import types as T

# The fixed bronze schema applied to every bronze JSON line.
BRONZE = T.StructType(
    [
        T.StructField("meta", T.StructType([T.StructField("dt", T.StringType()), T.StructField("uri", T.StringType())])),
        T.StructField("server_name", T.StringType()),
        T.StructField("wiki", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("user", T.StringType()),
        T.StructField("bot", T.BooleanType()),
        T.StructField("minor", T.BooleanType()),
        T.StructField("type", T.StringType()),
        T.StructField("length", T.StructType([T.StructField("old", T.IntegerType()), T.StructField("new", T.IntegerType())])),
        T.StructField("comment", T.StringType()),
        T.StructField("namespace", T.IntegerType()),
    ]
)

BRONZE_FIELDS = [f.name for f in BRONZE.fields]

# Every column of a change event as it is stored flat, with nested bronze
# paths spelled meta_*, length_*, revision_*.
CHANGE_EVENT = T.StructType(
    [
        T.StructField("rc_id", T.LongType()),
        T.StructField("meta_dt", T.StringType()),
        T.StructField("meta_uri", T.StringType()),
        T.StructField("meta_id", T.StringType()),
        T.StructField("meta_domain", T.StringType()),
        T.StructField("meta_stream", T.StringType()),
        T.StructField("server_name", T.StringType()),
        T.StructField("wiki", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("user", T.StringType()),
        T.StructField("bot", T.BooleanType()),
        T.StructField("minor", T.BooleanType()),
        T.StructField("type", T.StringType()),
        T.StructField("length_old", T.IntegerType()),
        T.StructField("length_new", T.IntegerType()),
        T.StructField("comment", T.StringType()),
        T.StructField("namespace", T.IntegerType()),
        T.StructField("revision_old", T.LongType()),
        T.StructField("revision_new", T.LongType()),
        T.StructField("bronze_file", T.StringType()),
    ]
)

CHANGE_EVENT_COLUMNS = [f.name for f in CHANGE_EVENT.fields]

# Change events in their nested bronze form, with the fields the feed sends
# beyond the fixed bronze schema (id, meta.id, meta.domain, meta.stream,
# revision). Used where a bronze copy must keep every column.
FULL_BRONZE = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField(
            "meta",
            T.StructType(
                [
                    T.StructField("dt", T.StringType()),
                    T.StructField("uri", T.StringType()),
                    T.StructField("id", T.StringType()),
                    T.StructField("domain", T.StringType()),
                    T.StructField("stream", T.StringType()),
                ]
            ),
        ),
        T.StructField("server_name", T.StringType()),
        T.StructField("wiki", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("user", T.StringType()),
        T.StructField("bot", T.BooleanType()),
        T.StructField("minor", T.BooleanType()),
        T.StructField("type", T.StringType()),
        T.StructField("length", T.StructType([T.StructField("old", T.IntegerType()), T.StructField("new", T.IntegerType())])),
        T.StructField("comment", T.StringType()),
        T.StructField("namespace", T.IntegerType()),
        T.StructField("revision", T.StructType([T.StructField("old", T.LongType()), T.StructField("new", T.LongType())])),
    ]
)

ENRICHED_COLUMNS = ["rc_id", "event_id", "bronze_file", "ts", "delta_bytes", "project", "page_title", "bot"]

SILVER_COLUMNS = ENRICHED_COLUMNS + ["event_date"]

WINDOW = T.StructType([T.StructField("start", T.TimestampType()), T.StructField("end", T.TimestampType())])

# Gold tables, each keyed by a time window.
BY_PROJECT = T.StructType(
    [
        T.StructField("window", WINDOW),
        T.StructField("project", T.StringType()),
        T.StructField("edits", T.LongType()),
        T.StructField("unique_pages", T.LongType()),
        T.StructField("bots_share", T.DoubleType()),
    ]
)

TOP_PAGES = T.StructType(
    [
        T.StructField("window", WINDOW),
        T.StructField("project", T.StringType()),
        T.StructField("page_title", T.StringType()),
        T.StructField("edits", T.LongType()),
    ]
)

SPIKES = T.StructType(
    [
        T.StructField("window", WINDOW),
        T.StructField("project", T.StringType()),
        T.StructField("edits_1m", T.LongType()),
        T.StructField("edits_10m", T.LongType()),
        T.StructField("ratio", T.DoubleType()),
        T.StructField("score", T.DoubleType()),
    ]
)

CROSS_PROJECT = T.StructType(
    [
        T.StructField("window", WINDOW),
        T.StructField("page_title", T.StringType()),
        T.StructField("projects", T.ArrayType(T.StringType())),
        T.StructField("total_edits", T.LongType()),
        T.StructField("n_projects", T.IntegerType()),
    ]
)

# Gold table name -> schema, as the streaming job and the dashboard name them.
GOLD = {
    "by_project": BY_PROJECT,
    "top_pages": TOP_PAGES,
    "spikes_v2": SPIKES,
    "crosslang_v2": CROSS_PROJECT,
}
