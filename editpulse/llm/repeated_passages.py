"""Removal of long repeated passages by grouping hashes and sorting the suffixes left open.

A byte goes if it lies in a string of WINDOW bytes that also starts anywhere
else. Only suffixes at sampled anchors are looked at first: every window is named
by the smallest hash of the GRAM-byte strings in it, so equal windows have equal
anchors. Where all windows of an anchor stand elsewhere too, they are decided; the rest is looked at again in
blocks of BLOCK windows. The few windows still open, at the ends of passages, go
through the suffix sort: sampled splitters deal them out by range of two hashes that
stand for the window, each bucket sorts its own, and neighbours are compared, also
across buckets.
"""

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from editpulse.llm.tables import read_table, saved
from editpulse.llm.textbytes import RollingHash, Texts, mix, runs, slices

WINDOW = 400
GRAM = 128
BLOCK = 16
#: Low bits of a sampled hash that hold its place, so that the leftmost of equals wins.
#: They reach further than the longest string that Spark can hold (2 GB).
PLACE_BITS = np.uint64(32)


def anchors(texts: Texts, window: int = WINDOW, gram: int = GRAM) -> dict[str, np.ndarray]:
    """For each anchor: text, first and last window start that it names, its place, and hashes of its gram and of all these windows."""
    names = ("text", "low", "high", "anchor", "gram", "context")
    size, offsets = len(texts.data), texts.offsets
    if size < window:
        return {name: np.zeros(0, np.int64) for name in names}
    rolling = RollingHash(texts.data)
    start = np.arange(size - gram + 1)
    value = rolling.ranges(start, start + gram)
    smallest = (value >> PLACE_BITS << PLACE_BITS) | start.astype(np.uint64)
    width, wanted = 1, window - gram + 1
    while 2 * width <= wanted:
        smallest = np.minimum(smallest[:-width], smallest[width:])
        width *= 2
    if width < wanted:
        smallest = np.minimum(smallest[: len(smallest) - wanted + width], smallest[wanted - width :])
    text, place = runs(np.maximum(0, np.diff(offsets) - window + 1))
    begins = offsets[text] + place
    anchor = (smallest[begins] & np.uint64((1 << int(PLACE_BITS)) - 1)).astype(np.int64)
    change = np.append(True, (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1]))[: len(anchor)]
    first = np.flatnonzero(change)
    last = np.append(first[1:], len(anchor))[: len(first)] - 1
    low, high, at = begins[first], begins[last], anchor[first]
    # The anchor's place in its windows is part of what must be equal.
    shape = mix(((at - low) * (window + 1) + high - low).astype(np.uint64))
    context = mix(rolling.ranges(low, high + window) + shape)
    home = offsets[text[first]]
    return dict(
        zip(names, (text[first], low - home, high - home, at - home, value[at].view(np.int64), context.view(np.int64)))
    )


def _sample_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in slices(batch.column("body")):
            found = anchors(texts)
            rows = pa.array(texts.first + found.pop("text"))
            found = {name: value.astype(np.int32) if name in ("low", "high", "anchor") else value for name, value in found.items()}
            same = {name: batch.column(name).take(rows) for name in ("doc", "check")}
            yield pa.RecordBatch.from_pydict(same | found)


def _window_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The windows of the spans asked for, in blocks whose place depends on the anchor alone.

    core is what all windows of a block share. A window is its core, the end of
    the bytes before it and the start of those after it, so ends (both, BLOCK - 1
    bytes each) tell the windows of equal cores apart.
    """
    reach = np.concatenate([np.arange(BLOCK - 1), WINDOW + np.arange(BLOCK - 1)])
    for batch in batches:
        spans, asked = batch.column("spans"), batch.column("spans").flatten()
        of = np.concatenate([[0], np.cumsum(spans.value_lengths().to_numpy())])
        names = ("low", "high", "anchor", "alone")
        all_low, all_high, all_anchor, all_alone = (asked.field(name).to_numpy(zero_copy_only=False) for name in names)
        for texts in slices(batch.column("body")):
            rows = len(texts.offsets) - 1
            part = slice(of[texts.first], of[texts.first + rows])
            text = np.repeat(np.arange(rows), np.diff(of[texts.first : texts.first + rows + 1]))
            low, high, anchor = (x[part].astype(np.int64) for x in (all_low, all_high, all_anchor))
            near, far = (anchor - high) // BLOCK, (anchor - low) // BLOCK
            span, place = runs(far - near + 1)
            first = anchor[span] - (near[span] + place) * BLOCK - BLOCK + 1
            begin, end = np.maximum(first, low[span]), np.minimum(first + BLOCK - 1, high[span])
            home = texts.offsets[text[span]]
            rolling = RollingHash(texts.data)
            shape = mix(((begin - first) * BLOCK + end - first).astype(np.uint64))
            context = mix(rolling.ranges(home + begin, home + end + WINDOW) + shape)
            ends = texts.data[np.clip((home + first)[:, None] + reach, 0, len(texts.data) - 1)]
            lengths = np.arange(len(span) + 1, dtype=np.int32) * len(reach)
            taken = pa.array(texts.first + text[span])
            yield pa.RecordBatch.from_pydict(
                {
                    "doc": batch.column("doc").take(taken),
                    "check": batch.column("check").take(taken),
                    "low": begin.astype(np.int32),
                    "high": end.astype(np.int32),
                    "skip": (begin - first).astype(np.int32),
                    "core": rolling.ranges(home + first + BLOCK - 1, home + first + WINDOW).view(np.int64),
                    "context": context.view(np.int64),
                    "ends": pa.Array.from_buffers(
                        pa.binary(), len(span), [None, pa.py_buffer(lengths), pa.py_buffer(ends.tobytes())]
                    ),
                    "alone": all_alone[part][span],
                }
            )


def multikey_order(token: np.ndarray, next_token: np.ndarray) -> np.ndarray:
    """Quicksort by the first token; only runs of equal first tokens are sorted by the next."""
    order = np.argsort(token)
    first = token[order]
    same = first[1:] == first[:-1]
    tied = np.append(same, False) | np.append(False, same)
    rest = order[tied]
    order[tied] = rest[np.lexsort([next_token[rest], token[rest]])]
    return order


def _compare_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorts one bucket and yields its repeated suffixes, and the first and last for the comparison across buckets."""
    held = list(batches)
    if not held or not sum(batch.num_rows for batch in held):
        return
    bucket = pa.Table.from_batches(held).combine_chunks()
    token, next_token = (bucket.column(name).to_numpy() for name in ("token", "next_token"))
    order = multikey_order(token, next_token)
    token, next_token = token[order], next_token[order]
    same = (token[1:] == token[:-1]) & (next_token[1:] == next_token[:-1])
    repeated = np.append(same, False) | np.append(False, same)
    edge = np.zeros(len(order), bool)
    edge[[0, -1]] = True
    alone = bucket.column("alone").to_numpy()[order]
    chosen = np.flatnonzero((repeated & alone) | edge)
    rows = bucket.take(pa.array(order[chosen])).append_column("repeated", pa.array(repeated[chosen]))
    yield from rows.append_column("edge", pa.array(edge[chosen])).to_batches()


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Removes the windows that start in the spans and describes what is left."""
    for batch in batches:
        spans, asked = batch.column("spans"), batch.column("spans").flatten()
        of = np.concatenate([[0], np.cumsum(spans.value_lengths().fill_null(0).to_numpy())])
        low, high = asked.field("low").to_numpy(), asked.field("high").to_numpy()
        removed, count, digest = [], [], []
        for texts in slices(batch.column("body")):
            for i, (a, b) in enumerate(zip(texts.offsets, texts.offsets[1:]), texts.first):
                data, (s, e) = texts.data[a:b], of[i : i + 2]
                if s < e:
                    change = np.zeros(len(data) + 1, np.int64)
                    np.add.at(change, low[s:e], 1)
                    np.add.at(change, high[s:e] + WINDOW, -1)
                    gone = np.cumsum(change[:-1]) > 0
                    removed.append(int(gone.sum()))
                    count.append(int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum()))
                    data = data[~gone]
                else:
                    removed.append(0)
                    count.append(0)
                digest.append(hashlib.sha256(data.tobytes()).hexdigest())
        yield pa.RecordBatch.from_pydict(
            {
                "doc_id": batch.column("doc_id"),
                "n_bytes": pa.array(batch.column("n_bytes")),
                "n_removed": pa.array(removed, pa.int64()),
                "n_spans": pa.array(count, pa.int64()),
                "kept_sha256": pa.array(digest, pa.string()),
            }
        )


def _decide(rows: DataFrame, name: str, context: str, label: str) -> tuple[DataFrame, DataFrame]:
    """Rows whose whole context stands elsewhere too, and rows that need a closer look.

    The latter share their name with rows in other contexts; one row shows each
    context, and is alone if no other row has it.
    """
    # Written first, so that Spark can split the join of a name that very many rows have.
    often = saved(rows.groupBy(name).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(name), f"{label}_often")
    found = saved(rows.join(often, name), f"{label}_repeats")
    rest = [column for column in rows.columns if column not in (name, context, "alone")]
    contexts = found.groupBy(name, context).agg(
        F.count(F.lit(1)).alias("n"), F.min("alone").alias("alone"), F.min(F.struct(*rest)).alias("at")
    )
    contexts = saved(contexts, f"{label}_contexts")
    sure = found.join(contexts.where("n > 1").select(name, context), [name, context])
    mixed = contexts.groupBy(name).agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1").select(name)
    mixed = saved(mixed, f"{label}_mixed")
    asked = contexts.join(mixed, name).select(name, "at.*", (F.col("alone") & (F.col("n") == 1)).alias("alone"))
    return sure.select("doc", "check", "low", "high"), asked


def find_repeats(texts: DataFrame) -> DataFrame:
    """(doc, check, spans): the window starts (low to high) of each text in texts (doc, check, body) that are repeated."""
    sampled = texts.mapInArrow(
        _sample_anchors, "doc long, check long, low int, high int, anchor int, gram long, context long"
    )
    sampled = saved(sampled, "passage_anchors").withColumn("alone", F.lit(True))
    sure, asked = _decide(sampled, "gram", "context", "passage")
    asked = asked.groupBy("doc", "check").agg(F.collect_list(F.struct("low", "high", "anchor", "alone")).alias("spans"))
    blocks = texts.join(asked, ["doc", "check"]).mapInArrow(
        _window_blocks,
        "doc long, check long, low int, high int, skip int, core long, context long, ends binary, alone boolean",
    )
    sure_blocks, open_blocks = _decide(saved(blocks, "passage_blocks"), "core", "context", "passage_block")
    place = F.col("start") - F.col("low") + F.col("skip")
    suffixes = open_blocks.select("*", F.explode(F.sequence("low", "high")).alias("start")).select(
        F.col("core").alias("token"),
        F.xxhash64(place, F.substring("ends", place + 1, F.lit(BLOCK - 1))).alias("next_token"),
        "doc",
        "check",
        "start",
        "alone",
    )
    suffixes = saved(suffixes, "passage_suffixes")
    sorted_suffixes = saved(
        suffixes.repartitionByRange("token", "next_token", "doc", "start").mapInArrow(
            _compare_neighbours, suffixes.schema.add("repeated", "boolean").add("edge", "boolean")
        ),
        "passage_sorted",
    )
    edges = sorted_suffixes.where("edge")
    across = edges.groupBy("token", "next_token").agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    starts = sorted_suffixes.where("repeated AND alone").unionByName(
        edges.where("alone AND NOT repeated").join(across, ["token", "next_token"])
    )
    spans = (
        sure.unionByName(sure_blocks)
        .unionByName(starts.select("doc", "check", F.col("start").alias("low"), F.col("start").alias("high")))
    )
    return spans.groupBy("doc", "check").agg(F.collect_list(F.struct("low", "high")).alias("spans"))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans, kept_sha256 for every row of docs.

    Texts are taken as UTF-8 bytes, null as empty; texts shorter than a window
    stay whole. Repeated rows count as repeats of each other, so both lose
    everything. All repeats are judged on the input: no copy is spared.
    """
    body = F.coalesce("text", F.lit(""))
    check = F.xxhash64(body)
    texts = docs.select("doc_id", F.coalesce("doc_id", check).alias("doc"), check.alias("check"), body.alias("body"))
    spans = find_repeats(texts.select("doc", "check", "body"))
    return (
        texts.join(spans, ["doc", "check"], "left")
        .select("doc_id", F.octet_length("body").cast("long").alias("n_bytes"), "spans", "body")
        .mapInArrow(_cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
    )


def repeated_passages_query(spark, folder: str) -> DataFrame:
    return remove_repeats(read_table(spark, folder, "documents"))
