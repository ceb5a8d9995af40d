"""Mixing sources to target weights.

Every source has a target number of words. Whole copies of a source cover as
much of its target as they can. For the rest, documents are counted by exact
length, each length gives its even share, and a bounded knapsack over the
remaining words picks the last few lengths. Which documents of a length are
taken is drawn by a seeded hash.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from editpulse.llm.tables import WORD, read_table, saved, with_positions

#: Words left to the exact search; also its memory bound.
SEARCH_WORDS = 4096


def fair_level(sources: DataFrame, budget: float) -> float:
    """The level L for which least(cap, weight * L) over all sources adds up to budget.

    Each step caps the sources the last level filled and shares the rest by
    weight; only two sums reach the driver.
    """
    level = 0.0
    while True:
        full = F.col("cap") <= F.col("weight") * level
        taken, weight = sources.agg(
            F.coalesce(F.sum(F.when(full, F.col("cap"))), F.lit(0)).cast("double"),
            F.coalesce(F.sum(F.when(~full, F.col("weight"))), F.lit(0)).cast("double"),
        ).first()
        if not weight:
            return level
        after = (budget - taken) / weight
        if after <= level * (1 + 1e-12):
            return level
        level = after


def fit_lengths(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each length to take so that their words come nearest to budget.

    lengths are distinct and positive, counts say how many documents have each.
    """
    order = np.argsort(-lengths)
    size, count = lengths[order].astype(np.int64), counts[order].astype(np.int64)
    total = int((size * count).sum())
    if budget >= total:
        return counts.astype(np.int64)
    # From the longest down, running totals rounded down never exceed the share.
    share = max(0, budget - SEARCH_WORDS // 2) / total
    take = np.diff(np.floor(np.cumsum(count) * share).astype(np.int64), prepend=0)
    take = np.minimum(take, count)
    left = int(budget - (size * take).sum())
    for k in np.flatnonzero(size <= left):
        if left <= SEARCH_WORDS:
            break
        more = min(int(count[k] - take[k]), left // int(size[k]))
        take[k] += more
        left -= more * int(size[k])
    spare = count - take
    if left > SEARCH_WORDS:
        # Every spare document is longer than what is left: take the shortest of
        # them, and give back shorter ones for what it is too long.
        free = np.flatnonzero(spare)[-1]
        shorter = (size < size[free]) & (take > 0)
        surplus = int(size[free]) - left
        back = fit_lengths(size[shorter], take[shorter], surplus)
        if abs(surplus - int((back * size[shorter]).sum())) < left:
            take[free] += 1
            take[shorter] -= back
    else:
        for k, n in _knapsack(size, spare, left):
            take[k] += n
    result = np.zeros(len(order), np.int64)
    result[order] = take
    return result


def _knapsack(size, spare, goal: int) -> list[tuple[int, int]]:
    """(position, number) pairs whose words are nearest to goal; sums are bits of an integer."""
    if goal <= 0:
        return []
    mask, sums, steps = (1 << (2 * goal)) - 1, 1, []
    for k in np.flatnonzero((spare > 0) & (size < 2 * goal)):
        free, pack = min(int(spare[k]), 2 * goal // int(size[k])), 1
        while free and not sums >> goal & 1:
            n = min(pack, free)
            steps.append((int(k), n, sums))
            sums |= sums << n * int(size[k]) & mask
            free, pack = free - n, 2 * pack
        if sums >> goal & 1:
            break
    reached = next(s for d in range(goal + 1) for s in (goal - d, goal + d) if sums >> s & 1)
    chosen = []
    for k, n, before in reversed(steps):
        if not before >> reached & 1:
            chosen.append((k, n))
            reached -= n * int(size[k])
    return chosen


def mix_sources(
    docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), share: float = 1.5, repeats: int = 2, seed: int = 7
) -> DataFrame:
    """doc_id, size, source_size, target, taken, source, copies, text_key for every row of docs.

    size is the number of words (null text: 0). Sources in code-point order,
    null last, weigh as `weights` say, over and over, and share `share` times all
    words; no target exceeds `repeats` times its source, the excess going to the
    others by weight. copies says how often the mix holds the document. Documents
    without words are never added by the draw. Repeated rows are drawn one by
    one; an empty table gives an empty result.
    """
    words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sized = saved(docs.select("doc_id", "source", words.alias("size"), F.xxhash64("text").alias("text_key")), "mix_sizes")
    sources = with_positions(
        sized.groupBy("source").agg(F.sum("size").alias("source_size")), [F.col("source").asc_nulls_last()], "rank"
    )
    weight = F.get(F.array(*map(F.lit, weights)), (F.col("rank") % len(weights)).cast("int"))
    sources = saved(
        sources.select("source", "source_size", weight.alias("weight"), (repeats * F.col("source_size")).alias("cap")),
        "mix_sources",
    )
    budget = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    target = F.least(F.col("cap").cast("double"), F.col("weight") * F.lit(fair_level(sources, budget)))
    goals = sources.select(
        "source",
        "source_size",
        target.alias("target"),
        F.coalesce(F.floor(target / F.nullif("source_size", F.lit(0))), F.lit(0)).alias("whole"),
    )
    by_length = sized.where("size > 0").groupBy("source", "size").agg(F.count(F.lit(1)).alias("n"))
    rest = F.round(F.col("target") - F.col("whole") * F.col("source_size")).cast("long")
    lengths = by_length.alias("l").join(goals.select("source", rest.alias("rest")).alias("g"), F.expr("l.source <=> g.source"))

    def choose(group: pd.DataFrame) -> pd.DataFrame:
        extra = fit_lengths(group["size"].to_numpy(), group["n"].to_numpy(), int(group["rest"].iloc[0]))
        return group[["source", "size"]].assign(extra=extra)

    extras = (
        lengths.select("l.source", "size", "n", "rest")
        .groupBy("source")
        .applyInPandas(choose, "source string, size long, extra long")
    )
    # Numbered in one global order, each source and length takes its first rows.
    drawn = with_positions(
        sized, [F.col("source"), F.col("size"), F.xxhash64(F.lit(seed), "doc_id", "text_key"), F.col("doc_id")], "place"
    )
    firsts = drawn.groupBy("source", "size").agg(F.min("place").alias("first"))
    plan = saved(
        firsts.alias("f")
        .join(goals.alias("g"), F.expr("f.source <=> g.source"))
        .join(extras.alias("e"), F.expr("f.source <=> e.source AND f.size = e.size"), "left")
        .select("f.source", "f.size", "first", "source_size", "target", "whole", F.coalesce("extra", F.lit(0)).alias("extra")),
        "mix_plan",
    )
    copies = F.col("whole") + (F.col("place") - F.col("first") < F.col("extra")).cast("long")
    return (
        drawn.alias("d")
        .join(plan.alias("p"), F.expr("d.source <=> p.source AND d.size = p.size"))
        .select("doc_id", "d.size", "source_size", "target", (F.col("d.size") * copies).alias("taken"), "d.source", copies.alias("copies"), "text_key")
    )


def take_mix(docs: DataFrame) -> DataFrame:
    """The mix itself: each row of docs as often as it is taken, all columns kept.

    Rows that repeat a doc_id and text are taken together, as the first of them.
    """
    key = lambda text_key: F.concat_ws(":", F.col("doc_id").cast("string"), text_key.cast("string")).alias("mix_key")
    taken = mix_sources(docs).groupBy(key(F.col("text_key"))).agg(F.sum("copies").alias("copies")).where("copies > 0")
    keyed = docs.select(key(F.xxhash64("text")), F.struct("*").alias("row"))
    return (
        keyed.join(taken, "mix_key")
        .dropDuplicates(["mix_key"])
        .select("row", F.explode(F.sequence(F.lit(1), F.col("copies"))))
        .select("row.*")
    )


def mixing_query(spark, folder: str) -> DataFrame:
    return mix_sources(read_table(spark, folder, "documents"))
