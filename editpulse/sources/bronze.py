"""The bronze layer: JSON-lines files of change events, one object per line.

Writing: records are written as UTF-8 JSON lines with at most `lines_per_file`
lines per file (the feed client's batch size is 50; at scale the same option
bounds file size). Reading: lines are read as text and parsed with the fixed
bronze schema by `parse_bronze`, so a bad line never fails the job, a
non-object line becomes an all-NULL record rather than being expanded like a
top-level JSON array, and a mistyped field is NULL on its own.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from editpulse import schemas
from editpulse.functions.json import is_json_object, with_parsed_json
from editpulse.functions.time import parse_event_time

# Records per bronze file written by the feed client.
LINES_PER_FILE = 50

# Bronze files in local folders are written without a checksum file beside each.
# With so few lines per file, making that second file takes as long as the first.
# Other file systems don't read these options.
NO_CHECKSUM_FILES = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}

_BOM = "\ufeff"


def clean_line(value: Column) -> Column:
    """Drops a leading byte-order mark and trailing carriage returns."""
    return F.regexp_replace(F.regexp_replace(value, f"^{_BOM}", ""), "\r+\\z", "")


def parse_bronze(lines: DataFrame, value: str = "value", schema=schemas.BRONZE) -> DataFrame:
    """Applies the bronze schema to each non-blank line.

    Adds `_is_object` (the line is one JSON object) and the schema's fields as
    top-level columns; all fields are NULL for a line that is not an object.
    Blank lines (after cleaning) are dropped. Other input columns are kept.
    The line is parsed once for the object test and once into the schema,
    both attached by a generator so no field re-parses it.
    """
    cleaned = lines.withColumn("_line", clean_line(F.col(value))).where(~F.col("_line").rlike(r"^\s*\z"))
    parsed = with_parsed_json(cleaned, "_line", _rec=F.from_json(F.col("_line"), schema))
    is_object = is_json_object(F.col("_line"), F.col("_json"))
    others = [c for c in lines.columns if c != value]
    return parsed.select(*others, is_object.alias("_is_object"), "_rec").select(
        *others,
        "_is_object",
        *[F.when(F.col("_is_object"), F.col("_rec")[f.name]).alias(f.name) for f in schema.fields],
    )


def scan_bronze_lines(bronze_lines: DataFrame) -> DataFrame:
    """bronze_lines (file_name, line_no, value) -> one row per non-blank line with
    the bronze schema applied."""
    return parse_bronze(bronze_lines).drop("_is_object")


def quality_report(bronze_lines: DataFrame) -> DataFrame:
    """Per bronze file: lines kept by the scan, lines that are not one JSON
    object, objects with a missing or unreadable event time, and objects with
    neither a server name nor a wiki id.

    One aggregate over every line (blank ones included, so a file of blank
    lines still gets a row of zeros), partially aggregated before its shuffle.
    """
    cleaned = bronze_lines.select("file_name", clean_line(F.col("value")).alias("_line"))
    parsed = with_parsed_json(cleaned, "_line", _rec=F.from_json(F.col("_line"), schemas.BRONZE))
    blank = F.col("_line").rlike(r"^\s*\z")
    obj = ~blank & is_json_object(F.col("_line"), F.col("_json"))
    record = F.col("_rec")
    return parsed.groupBy("file_name").agg(
        F.count_if(~blank).alias("n_lines"),
        F.count_if(~blank & ~obj).alias("n_malformed"),
        F.count_if(obj & parse_event_time(record["meta"]["dt"]).isNull()).alias("n_bad_time"),
        F.count_if(obj & record["server_name"].isNull() & record["wiki"].isNull()).alias("n_no_project"),
    )


def bronze_records(change_events: DataFrame, full: bool = False, extra: list[str] = ()) -> DataFrame:
    """Flat change events -> nested bronze records (meta.dt, length.old, ...).

    With `full`, the feed fields beyond the fixed schema are kept too (id,
    meta.id/domain/stream, revision), so no column is lost. `extra` columns
    are carried as top-level fields.
    """
    meta = [F.col("meta_dt").alias("dt"), F.col("meta_uri").alias("uri")]
    if full:
        meta += [F.col("meta_id").alias("id"), F.col("meta_domain").alias("domain"), F.col("meta_stream").alias("stream")]
    cols = [
        F.struct(*meta).alias("meta"),
        "server_name",
        "wiki",
        "title",
        "user",
        "bot",
        "minor",
        "type",
        F.struct(F.col("length_old").alias("old"), F.col("length_new").alias("new")).alias("length"),
        "comment",
        "namespace",
    ]
    if full:
        cols = [F.col("rc_id").alias("id")] + cols + [
            F.struct(F.col("revision_old").alias("old"), F.col("revision_new").alias("new")).alias("revision")
        ]
    return change_events.select(*cols, *extra)


def to_json_lines(records: DataFrame) -> DataFrame:
    """Each record as one JSON object of text (NULL fields left out)."""
    return records.select(F.to_json(F.struct(*records.columns)).alias("value"))


# Layout of the UTC write-time stamp of a bronze batch (year to second).
BATCH_STAMP = "yyyyMMdd'T'HHmmss"


def write_lines(
    lines: DataFrame, path: str, lines_per_file: int = LINES_PER_FILE, mode: str = "error", stamp: bool = False
) -> None:
    """Writes a one-column text DataFrame as UTF-8 JSON-lines files of at most
    `lines_per_file` lines. With `stamp`, files go under batch=<UTC write time
    to the second>, so successive writes into one folder never collide and
    sort in write order."""
    writer_input = lines
    if stamp:
        stamp_col = F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), BATCH_STAMP)
        writer_input = lines.withColumn("batch", stamp_col)
    writer = writer_input.write.mode(mode).option("maxRecordsPerFile", lines_per_file).options(**NO_CHECKSUM_FILES)
    if stamp:
        writer = writer.partitionBy("batch")
    writer.text(path)


def read_lines(spark, path: str) -> DataFrame:
    """Bronze files as text lines, with the file each line came from."""
    return spark.read.format("text").load(path).select("value", F.col("_metadata.file_name").alias("file_name"))


def read_bronze(spark, path: str, schema=schemas.BRONZE) -> DataFrame:
    """Bronze files read back with the fixed bronze schema, one row per
    non-blank line."""
    return parse_bronze(read_lines(spark, path).drop("file_name"), schema=schema).drop("_is_object")
