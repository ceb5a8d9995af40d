"""JSON tests on payload text, evaluated JVM-side through Spark's VARIANT type.

Parsing a payload is the costly step, so it is done once per row: the text is
parsed inside brackets, `[text]`, and the result is attached as a column by a
one-element generator (`with_parsed_json`). Catalyst does not share a common
subexpression across the short-circuit branches of a predicate, and would
otherwise inline the parse into every test that reads the value; a
generator's output cannot be inlined, so every test below reads the parsed
column.

Parsing also checks that the text is exactly one JSON value: Spark's parser
stops after the first value it reads, so `1 2` or `1] [2` would pass a plain
parse. A hash of the text therefore follows it inside the brackets. It is the
second and last element only if the text is one complete value.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Leading JSON white space (RFC 8259: space, tab, LF, CR) and an object opener.
_OBJECT_START = r"^[ \t\n\r]*\{"

# Variant types that hold a JSON number or boolean.
_NUMERIC_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE", "BOOLEAN")


def guarded_parse(text: Column) -> Column:
    """`[text,hash of text]` parsed as a VARIANT array, or NULL when that is not valid JSON."""
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), F.xxhash64(text).cast("string"), F.lit("]")))


def with_parsed_json(df: DataFrame, text: str, name: str = "_json", **extra: Column) -> DataFrame:
    """Adds the guarded parse of column `text` as column `name`, computed
    once per row; `extra` columns are computed alongside it the same way."""
    # An object may repeat a key (RFC 8259 allows it; the last value counts).
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    fields = [guarded_parse(F.col(text)).alias(name)] + [c.alias(k) for k, c in extra.items()]
    return df.select("*", F.inline(F.array(F.struct(*fields))))


def is_one_value(text: Column, parsed: Column) -> Column:
    """The text was exactly one JSON value (any kind, including null)."""
    hash_follows = F.try_variant_get(parsed, "$[1]", "long") == F.xxhash64(text)
    return F.coalesce(hash_follows, F.lit(False)) & F.variant_get(parsed, "$[2]", "variant").isNull()


def is_json_object(text: Column, parsed: Column) -> Column:
    """The text was exactly one JSON value, and that value is an object."""
    return is_one_value(text, parsed) & text.rlike(_OBJECT_START)


def string_field(parsed: Column, name: str) -> Column:
    """The top-level field `name` of the value when it is a JSON string, else NULL."""
    field = F.variant_get(parsed, f"$[0].{name}", "variant")
    return F.when(F.schema_of_variant(field) == "STRING", F.try_variant_get(field, "$", "string"))


def numerically_zero_or_absent(parsed: Column, name: str) -> Column:
    """True when the top-level field `name` is absent, or a number or boolean
    equal to 0: 0, 0.0, -0.0 and false pass; JSON null, strings such as "0",
    true and other numbers fail."""
    field = F.variant_get(parsed, f"$[0].{name}", "variant")
    kind = F.schema_of_variant(field)
    numeric = kind.isin(*_NUMERIC_TYPES) | kind.startswith("DECIMAL")
    return field.isNull() | (numeric & (F.try_variant_get(field, "$", "double") == 0))
