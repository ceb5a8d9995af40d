"""What each filter of a chain removes, for every order in which the chain can run.

Every document gets a mask of the filters it fails. Counts of masks, per part of
the table, are all the audit needs: they form a decision diagram with one level
per filter, whose nodes carry the number of documents below them. Swapping
neighbouring levels leads from one order to the next, and the path on which
nothing fails tells how many documents are left after each step.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from editpulse.llm.tables import read_table, saved
from editpulse.llm.textbytes import RollingHash, find_words, slices

#: The filters of the standard chain: few words, few different words, many capitals, symbols, a copy of an earlier text.
FILTERS = "ABCDE"
SYMBOLS = "#$%&*|"
AUDIT_SCHEMA = (
    "part string, filter_order string, step int, kept long, removed long, redundant long, "
    "unique_fails long, good_lost long, toxic_lost long, shapley long"
)


def level_swaps(n: int) -> list[int]:
    """Places k whose swaps of items k and k + 1, one after another, lead through all orders of n items."""
    if n < 2:
        return []
    swaps: list[int] = []
    inner = level_swaps(n - 1)
    for turn in range(len(inner) + 1):
        # The last item travels to the front or back again, then the others take one step.
        swaps += range(n - 1) if turn % 2 else range(n - 2, -1, -1)
        if turn < len(inner):
            swaps.append(inner[turn] + (turn % 2 == 0))
    return swaps


class Diagram:
    """A decision diagram over failure masks; equal nodes of a level are one node.

    counts[mask] holds the figures of one mask (documents, good ones, ...); bit k
    of the mask is set if filter k fails. levels[k] maps a node to its children
    (fails, passes) by the filter order[k]; weight holds the sum of figures below
    a node.
    """

    def __init__(self, counts: np.ndarray):
        self.order = list(range(int(np.log2(len(counts)))))
        self.weight: list[np.ndarray] = []
        leaves: dict[tuple, int] = {}
        below = [leaves.setdefault(tuple(c), len(leaves)) for c in counts]
        self.weight += [np.array(c) for c in leaves]
        self.levels: list[dict[int, tuple[int, int]]] = []
        for _ in self.order:
            # The upper half of the masks fails the last filter that is still undecided.
            half, level = len(below) // 2, {}
            below = [self._node(level, pair) for pair in zip(below[half:], below[:half])]
            self.levels.append({node: pair for pair, node in level.items()})
        self.levels.reverse()
        self.root = below[0]

    def _node(self, level: dict[tuple[int, int], int], pair: tuple[int, int]) -> int:
        if pair not in level:
            level[pair] = len(self.weight)
            self.weight.append(self.weight[pair[0]] + self.weight[pair[1]])
        return level[pair]

    def swap(self, k: int) -> None:
        """Lets the filters of levels k and k + 1 change places. Nodes of level k stay, with new children."""
        lower: dict[tuple[int, int], int] = {}
        below = self.levels[k + 1]
        for node, (fails, passes) in self.levels[k].items():
            (both, first), (second, neither) = below[fails], below[passes]
            self.levels[k][node] = self._node(lower, (both, second)), self._node(lower, (first, neither))
        self.levels[k + 1] = {node: pair for pair, node in lower.items()}
        self.order[k], self.order[k + 1] = self.order[k + 1], self.order[k]

    def steps(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(filter, figures left after it, figures it removes) along the path on which nothing fails."""
        node = self.root
        for number, level in zip(self.order, self.levels):
            fails, node = level[node]
            yield number, self.weight[node], self.weight[fails]


def audit_part(part: str, counts: np.ndarray, names: str = FILTERS) -> pd.DataFrame:
    """All orders of one part; counts[mask] = (documents, good, toxic)."""
    diagram = Diagram(counts)
    masks = np.arange(len(counts))
    failing = [int(counts[masks >> k & 1 == 1, 0].sum()) for k in range(len(names))]
    rows, total = [], [0] * len(names)
    for swap in [None, *level_swaps(len(names))]:
        if swap is not None:
            diagram.swap(swap)
        order = "".join(names[k] for k in diagram.order)
        for step, (k, kept, removed) in enumerate(diagram.steps(), 1):
            total[k] += int(removed[0])
            rows.append((part, order, step, kept[0], removed[0], failing[k] - removed[0], counts[1 << k, 0], removed[1], removed[2], k))
    columns = [field.split()[0] for field in AUDIT_SCHEMA.split(", ")]
    return pd.DataFrame(rows, columns=columns).assign(shapley=lambda found: found["shapley"].map(dict(enumerate(total))))


def audit_orders(masks: DataFrame, names: str = FILTERS) -> DataFrame:
    """One row per part, order of the filters and step.

    masks has part, mask (bit k: fails filter k), good and toxic (booleans), one
    row per document. kept: documents left after the step. removed: by this step.
    redundant: failing the step's filter, but removed earlier. unique_fails:
    failing this filter only. good_lost, toxic_lost: removed here. shapley: what
    the filter removes, summed over all orders. At most 2 ** filters rows of
    counts meet in one task for a part, whatever its size.
    """
    counts = masks.groupBy("part", "mask").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic")
    )

    def run(group: pd.DataFrame) -> pd.DataFrame:
        table = np.zeros((1 << len(names), 3), np.int64)
        table[group["mask"].to_numpy()] = group[["n", "good", "toxic"]].to_numpy()
        return audit_part(group["part"].iloc[0], table, names)

    return counts.groupBy("part").applyInPandas(run, AUDIT_SCHEMA)


def text_faults(docs: DataFrame) -> DataFrame:
    """doc_id, source, digest and the mask of the filters that look at one text only (A to D)."""
    body = F.coalesce("text", F.lit(""))
    inputs = docs.select("doc_id", "source", F.unhex(F.sha2(body, 256)).alias("digest"), body.alias("body"))
    symbol = np.isin(np.arange(256), list(SYMBOLS.encode()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            masks = np.zeros(batch.num_rows, np.int32)
            for texts in slices(batch.column("body")):
                words = find_words(texts)
                n = np.diff(words.of)
                of = np.repeat(np.arange(len(n)), n)
                hashes = RollingHash(texts.data).ranges(words.start, words.end)
                order = np.lexsort((hashes, of))
                new = np.ones(len(order), bool)
                new[1:] = (np.diff(hashes[order]) != 0) | (np.diff(of[order]) != 0)
                different = np.bincount(of[order][new], minlength=len(n))

                def count(hits: np.ndarray) -> np.ndarray:
                    return np.diff(np.concatenate([[0], np.cumsum(hits)])[texts.offsets])

                capitals = count((texts.data >= ord("A")) & (texts.data <= ord("Z")))
                code_points = count(texts.data & 0xC0 != 0x80)
                fails = [n < 200, 100 * different < 50 * n, 100 * capitals > 2 * code_points, count(symbol[texts.data]) > 0]
                masks[texts.first : texts.first + len(n)] = sum(f.astype(np.int32) << k for k, f in enumerate(fails))
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(masks)], ["doc_id", "source", "digest", "mask"])

    return inputs.mapInArrow(run, inputs.drop("body").schema.add("mask", "integer"))


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The audit of the standard chain; each source is a part, and null counts as the empty source.

    Filter E fails a text that equals one with a smaller doc_id anywhere in the
    table; a null doc_id is smaller than none and has none before it. Null texts
    count as empty. Repeated rows count as often as they stand there. A document
    with several labels counts as good (toxic) if one of them says so.
    """
    faults = saved(text_faults(docs), "text_faults")
    # Written out, so that the join below shuffles both sides anew and Spark can split a text that many rows hold.
    copied = faults.groupBy("digest").agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("n")).where("n > 1")
    first = saved(copied.drop("n"), "first_texts")
    marks = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    is_copy = F.coalesce(F.col("doc_id") > F.col("first_id"), F.lit(False)).cast("int")
    masks = faults.join(first, "digest", "left").join(marks, "doc_id", "left").select(
        F.coalesce("source", F.lit("")).alias("part"), F.col("mask").bitwiseOR(F.shiftleft(is_copy, 4)).alias("mask"), "good", "toxic"
    )
    return audit_orders(masks)


def filter_audit_query(spark, folder: str) -> DataFrame:
    return audit_filters(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
