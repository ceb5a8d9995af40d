"""Rule-based quality filter: a table of thresholds compiled into one projection.

Each rule bounds one ratio of a text (length, symbols, stop words, lines). All
ratios and all verdicts are plain Spark expressions, so the filter runs inside
the scan's own stage.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from editpulse.llm.tables import WORD, read_table

SYMBOLS = "#*$%&|<>"

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in is that for it with as was on are by this be from or an "
    "der die das und in den von zu mit sich des auf für ist im dem nicht ein eine "
    "de la le et les des en un une du dans que qui est pour au sur pas avec "
    "el los las del por con una para su al lo como no se y"
).split()


class Rule(NamedTuple):
    """A text passes if low <= metric <= high; None leaves a side open."""

    name: str
    metric: str
    low: float | None
    high: float | None


RULES = (
    Rule("word_length", "word_chars / n_words", 2, 15),
    Rule("symbols", "n_symbols / n_words", None, 0.1),
    Rule("stop_words", "n_stop_words / n_words", 0.02, None),
    Rule("repeated_lines", "dup_line_chars / line_chars", None, 0.3),
    Rule("repeated_phrases", "n_repeat_words / n_words", None, 0.5),
)


def _let(value: Column, body) -> Column:
    """body(value), with value worked out once per row."""
    return F.transform(F.array(value), body)[0]


def _repeated_words(words: Column) -> Column:
    """Words that lie in a three-word window which the text holds twice or more."""
    windows = F.when(
        F.size(words) >= 3,
        F.transform(
            F.sequence(F.lit(0), F.size(words) - 3),
            lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)),
        ),
    ).otherwise(F.array().cast("array<bigint>"))

    def covered(ordered: Column) -> Column:
        same = lambda x, i: x["k"].eqNullSafe(F.get(ordered, i - 1)["k"]) | x["k"].eqNullSafe(
            F.get(ordered, i + 1)["k"]
        )
        starts = F.sort_array(F.transform(F.filter(ordered, same), lambda x: x["i"]))
        # A window adds as many words as it reaches past the one before it.
        return F.aggregate(
            starts,
            F.struct(F.lit(-3).alias("last"), F.lit(0).alias("n")),
            lambda acc, i: F.struct(i.alias("last"), (acc["n"] + F.least(F.lit(3), i - acc["last"])).alias("n")),
            lambda acc: acc["n"],
        )

    def count(keys: Column) -> Column:
        pairs = F.transform(keys, lambda k, i: F.struct(k.alias("k"), i.alias("i")))
        return F.when(F.size(F.array_distinct(keys)) == F.size(keys), F.lit(0)).otherwise(
            _let(F.sort_array(pairs), covered)
        )

    return _let(windows, count)


def text_metrics(docs: DataFrame, text: str = "text") -> DataFrame:
    """doc_id and the counts the rules use, for every row; a null text counts as empty."""
    body = F.coalesce(F.col(text), F.lit(""))
    split = docs.select(
        "doc_id",
        body.alias("body"),
        F.filter(F.split(body, r"[\x20\x09-\x0D]+"), lambda w: w != "").alias("words"),
        F.filter(F.split(body, "\n"), lambda line: line.rlike(WORD)).alias("lines"),
    )
    return split.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.length("body") - F.length(F.translate("body", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        F.length(F.array_join("lines", "")).alias("line_chars"),
        (F.length(F.array_join("lines", "")) - F.length(F.array_join(F.array_distinct("lines"), ""))).alias("dup_line_chars"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _let(F.col("words"), _repeated_words).cast("long").alias("n_repeat_words"),
        F.size(F.filter("words", lambda w: w.isin(*dict.fromkeys(STOP_WORDS)))).cast("long").alias("n_stop_words"),
    )


def apply_rules(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Every document with its counts, the rules it fails and the verdict.

    base_failed: fewer than 50 words, or more than half of the words in repeated
    three-word windows. A text without words fails base and has no ratios, so no
    rule is listed for it. Repeated rows are judged one by one; columns other
    than doc_id and text are not read.
    """

    def fails(rule: Rule) -> Column:
        part, whole = rule.metric.split(" / ")
        value = F.col(part) / F.nullif(F.col(whole), F.lit(0))
        low = F.lit(False) if rule.low is None else value < rule.low
        high = F.lit(False) if rule.high is None else value > rule.high
        return F.when(low | high, F.lit(rule.name))

    base_failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    failed = F.array_compact(F.array(*map(fails, rules)))
    return text_metrics(docs).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        (~base_failed & (F.size(failed) == 0)).alias("kept"),
        failed.alias("failed_rules"),
    )


def quality_rules_query(spark, folder: str) -> DataFrame:
    return apply_rules(read_table(spark, folder, "documents"))
