"""Event-time expressions. All are JVM-side and independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 instants as the feed sends them: a date, 'T' or a space, a time to
# the second, an optional fraction, then 'Z', a +HH:MM / -HH:MM offset, or
# nothing (UTC). \z anchors at the very end, so a trailing line break fails.
ISO_INSTANT = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(?:\.\d+)?(?:Z|[+-]\d{2}:\d{2})?\z"

# One strict layout for the parser: 'T', a fraction of 1 to 6 digits if any,
# and an explicit zone.
_LAYOUT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"


def parse_event_time(text: Column) -> Column:
    """Read an ISO-8601 instant as a TIMESTAMP; NULL for anything else, never an error.

    One regular-expression test guards the accepted shapes; the text is then
    brought to one layout with cheap string operations ('T' as separator,
    fraction cut to microseconds only on the rare long values, 'Z' added when
    no zone is given) and parsed strictly, so impossible dates and times such
    as Feb 30 or 24:00 give NULL.
    """
    zoned = text.endswith("Z") | F.substring(text, -6, 1).isin("+", "-")
    cut = F.when(F.length(text) > 26, F.regexp_replace(text, r"(\.\d{6})\d+", "$1")).otherwise(text)
    layout = F.overlay(F.when(zoned, cut).otherwise(F.concat(cut, F.lit("Z"))), F.lit("T"), 11, 1)
    return F.when(text.rlike(ISO_INSTANT), F.try_to_timestamp(layout, F.lit(_LAYOUT)))


def utc_wall_clock(ts: Column) -> Column:
    """An instant as a zone-less TIMESTAMP_NTZ holding its UTC wall-clock time."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts), F.expr("timestamp_ntz'1970-01-01 00:00:00'"))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant."""
    return F.to_date(utc_wall_clock(ts))

