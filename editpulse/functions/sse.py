"""Server-sent-event frame parsing as Spark SQL array expressions.

A frame is a block of `field: value` lines. Lines starting with ':' are
comments. The field runs to the first colon and one leading space of the value
is dropped; a line without a colon is a field with an empty value. `event`
takes the last `event` value (default 'message') and `data` joins every `data`
value with LF.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def frame_fields(block: Column) -> Column:
    """The frame's non-comment lines as an array of struct<field, value>."""
    lines = F.transform(F.split(block, "\n"), lambda line: F.regexp_replace(line, "\r\\z", ""))
    kept = F.filter(lines, lambda line: ~line.startswith(":"))
    return F.transform(
        kept,
        lambda line: F.struct(
            F.when(F.instr(line, ":") > 0, F.substring_index(line, ":", 1)).otherwise(line).alias("field"),
            F.when(
                F.instr(line, ":") > 0,
                F.regexp_replace(F.substring(line, F.instr(line, ":") + 1, 1 << 30), "^ ", ""),
            )
            .otherwise(F.lit(""))
            .alias("value"),
        ),
    )


def frame_event(fields: Column) -> Column:
    """The value of the last `event` field, or 'message' when there is none."""
    events = F.filter(fields, lambda f: f["field"] == "event")
    return F.coalesce(F.try_element_at(events, F.lit(-1))["value"], F.lit("message"))


def frame_data(fields: Column) -> Column:
    """All `data` values joined with LF, or the empty string when there is none."""
    data = F.filter(fields, lambda f: f["field"] == "data")
    return F.array_join(F.transform(data, lambda f: f["value"]), "\n")
