"""Quality classifier: logistic regression on hashed word n-grams.

The model is fitted with follow-the-regularised-leader updates, one document at
a time, and scored as a sparse dot product: the mean weight of a text's n-grams.
An n-gram is one word or two neighbours, both as written and as word shapes
(which kinds of characters a word has), so unseen words still say something.
"""

from collections.abc import Iterator
from itertools import cycle, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from editpulse.llm.tables import read_table
from editpulse.llm.textbytes import RollingHash, Texts, find_words, mix, slices

WEIGHTS = 1 << 18
TRAIN_ROWS = 10_000
#: Updates the model gets in all; a small sample is gone through more often.
UPDATES = 30_000
CUTOFF = 0.3

#: A bit for lower case and other letters, upper case, digits, and groups of signs.
SHAPE = np.full(256, 1 << 15, np.uint16)
SHAPE[ord("a") : ord("z") + 1] = SHAPE[128:] = 1
SHAPE[ord("A") : ord("Z") + 1] = 2
SHAPE[ord("0") : ord("9") + 1] = 4
for _bit, _signs in enumerate((b".,", b";:", b"!?", b"'\"()", b"-", b"#*", b"$%", b"&|", b"<>", b"/\\_=+", b"{}[]"), 3):
    SHAPE[list(_signs)] = 1 << _bit


def features(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hashed n-grams of all texts, and where each text's n-grams start and end."""
    words = find_words(texts)
    n = len(words.start)
    if not n:
        return np.zeros(0, np.int64), np.zeros(len(texts.offsets), np.int64)
    spelt = RollingHash(texts.data).ranges(words.start, words.end)
    bounds = np.stack([words.start, words.end], 1).ravel()
    kinds = SHAPE[texts.data]
    shape = np.bitwise_or.reduceat(np.append(kinds, np.uint16(0)), bounds)[::2].astype(np.uint64)
    first = np.zeros(n, bool)
    first[words.of[:-1][words.of[:-1] < words.of[1:]]] = True

    def pairs(x: np.ndarray) -> np.ndarray:
        before = np.roll(x, 1)
        before[first] = 0
        return mix(before * np.uint64(0x9E3779B97F4A7C15) + x)

    repeat = np.roll(spelt, 1) == spelt
    repeat[first] = False
    grams = np.stack(
        [spelt, pairs(spelt), mix(shape + np.uint64(1 << 20)), pairs(shape + np.uint64(1 << 21)), mix(repeat.astype(np.uint64) + np.uint64(1 << 22))],
        1,
    )
    return (grams.ravel() % np.uint64(WEIGHTS)).astype(np.int64), words.of * grams.shape[1]


def example(grams: np.ndarray, label: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Distinct n-grams, the share of the text each has, and the label."""
    keys, counts = np.unique(grams, return_counts=True)
    return keys.astype(np.int32), (counts / max(1, len(grams))).astype(np.float32), label


def fit(examples: Iterator[tuple[np.ndarray, np.ndarray, int]], rate=0.5, soft=1e-3, l1=1e-5, l2=1e-4, bias_rate=0.02) -> np.ndarray:
    """Weights, the bias last, from examples taken in order."""
    z, squares, weights = (np.zeros(WEIGHTS, np.float64) for _ in range(3))
    bias = 0.0
    for keys, x, label in examples:
        w = weights[keys]
        miss = 1 / (1 + np.exp(-np.clip(w @ x + bias, -35, 35))) - label
        gradient = miss * x
        grown = squares[keys] + gradient**2
        z[keys] += gradient - (np.sqrt(grown) - np.sqrt(squares[keys])) / rate * w
        squares[keys] = grown
        lean = z[keys]
        weights[keys] = np.where(
            np.abs(lean) <= l1, 0, -(lean - np.sign(lean) * l1) / ((soft + np.sqrt(grown)) / rate + l2)
        )
        bias -= bias_rate * miss
    return np.append(weights, bias).astype(np.float32)


def train(docs: DataFrame, labels: DataFrame, train_rows: int = TRAIN_ROWS, updates: int = UPDATES) -> np.ndarray:
    """The model from at most train_rows labelled documents, drawn by a hash of doc_id.

    labels: doc_id, quality (0 or 1); other rows are left out. One task fits the
    model, as each update builds on the last; the bound keeps that task the same
    at every corpus size. Without labelled rows every text scores 0.5.
    """
    known = labels.where(F.col("quality").isin(0, 1)).groupBy("doc_id").agg(F.max("quality").cast("int").alias("label"))
    drawn = F.xxhash64("doc_id", F.lit(3))
    sample = known.withColumn("draw", drawn).orderBy("draw", "doc_id").limit(train_rows)
    rows = (
        docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").repartition(1).sortWithinPartitions("draw", "text").select("text", "label")
    )

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = []
        for batch in batches:
            label = batch.column("label").to_numpy()
            for texts in slices(batch.column("text")):
                grams, of = features(texts)
                seen += [example(grams[a:b], int(label[texts.first + i])) for i, (a, b) in enumerate(zip(of, of[1:]))]
        weights = fit(islice(cycle(seen), updates))
        yield pa.RecordBatch.from_arrays([pa.array([weights.tobytes()], pa.binary())], ["model"])

    models = rows.mapInArrow(learn, "model binary").collect()
    return np.frombuffer(models[0][0], np.float32) if models else np.zeros(WEIGHTS + 1, np.float32)


def score(docs: DataFrame, model: np.ndarray, keep: list[str], name: str = "score") -> DataFrame:
    """The columns in keep plus the score, from 0 to 1, under `name`; a null or empty text gets the bias alone."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    inputs = docs.select(*dict.fromkeys([*keep, "text"]))

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, bias = shared.value[:-1].astype(np.float64), float(shared.value[-1])
        for batch in batches:
            scores = np.full(batch.num_rows, bias)
            for texts in slices(batch.column("text")):
                grams, of = features(texts)
                sums = np.concatenate([[0.0], np.cumsum(weights[grams])])
                scores[texts.first : texts.first + len(of) - 1] += (sums[of[1:]] - sums[of[:-1]]) / np.maximum(1, np.diff(of))
            result = pa.array(1 / (1 + np.exp(-np.clip(scores, -35, 35))))
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(keep)], result], [*keep, name])

    return inputs.mapInArrow(rate, inputs.select(*keep).schema.add(name, "double"))


def is_held_out(doc_id: Column) -> Column:
    """A fifth of the documents never take part in training."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, held_out, score, predicted for every row of docs."""
    model = train(docs, labels.where(~is_held_out(F.col("doc_id"))))
    return score(docs, model, ["doc_id"]).select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= CUTOFF).cast("int").alias("predicted")
    )


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """docs without those that the model, trained on them, holds for bad; all columns kept."""
    model = train(docs, labels.where(~is_held_out(F.col("doc_id"))))
    name = "score_" + max(docs.columns, key=len)  # longer than any column, so none has it
    return score(docs, model, docs.columns, name).where(F.col(name) >= CUTOFF).select(*docs.columns)


def quality_model_query(spark, folder: str) -> DataFrame:
    return score_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
