"""Similarity join on word n-grams: MinHash bands find candidates, full sets decide.

Two texts are linked if the Jaccard similarity of their sets of five-word
shingles reaches a threshold. Texts whose sketches agree in one band fall into
one bucket. Each bucket compares its texts' whole shingle sets; a large bucket is
cut into blocks, and every pair of blocks is one unit of work. Pairs are counted
where they are found and never written out.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from editpulse.llm.components import components
from editpulse.llm.tables import read_table, saved
from editpulse.llm.textbytes import RollingHash, Texts, find_words, mix, slices

SHINGLE_WORDS = 5
THRESHOLD = 0.8
#: Texts of a bucket that one unit of work compares with as many others.
BLOCK = 256


def choose_bands(threshold: float = THRESHOLD, recall: float = 0.9999, hashes: int = 128) -> tuple[int, int]:
    """(bands, rows): the longest bands that still find a pair at the threshold with the given recall."""
    best = (1, 1)
    for rows in range(1, hashes + 1):
        bands = max(1, math.ceil(math.log(1 - recall) / math.log1p(-(threshold**rows)))) if threshold < 1 else 1
        if bands * rows > hashes:
            break
        best = (bands, rows)
    return best


def shingles(texts: Texts, words_each: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Shingle hashes of all texts, and where each text's begin and end.

    A text of one to four words has one shingle, a text without words none.
    """
    words = find_words(texts)
    hashes = RollingHash(texts.data).ranges(words.start, words.end)
    last = np.repeat(words.of[1:], np.diff(words.of))
    place = np.arange(len(hashes))
    total = np.zeros(len(hashes), np.uint64)
    padded = np.concatenate([hashes, np.zeros(words_each, np.uint64)])
    for k in range(words_each):
        total = total * np.uint64(0xD6E8FEB86659FD93) + np.where(place + k < last, padded[k : k + len(hashes)], np.uint64(0))
    starts = place + words_each <= last
    starts[words.of[:-1][np.diff(words.of) > 0]] = True
    return mix(total[starts]), np.concatenate([[0], np.cumsum(starts)])[words.of]


def sketch(docs: DataFrame, bands: int, rows: int) -> DataFrame:
    """doc_id, text_key and one hash per band; a text without words has no bands."""
    rng = np.random.Generator(np.random.PCG64(5))
    factors = rng.integers(0, 2**63, bands * rows, np.uint64) * np.uint64(2) + np.uint64(1)
    inputs = docs.select("doc_id", F.md5(F.coalesce("text", F.lit(""))).alias("text_key"), F.col("text").alias("body"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.zeros((batch.num_rows, bands), np.uint64)
            filled = np.zeros(batch.num_rows, bool)
            for texts in slices(batch.column("body")):
                items, of = shingles(texts)
                some = np.flatnonzero(np.diff(of))
                if not len(some):
                    continue
                for band in range(bands):
                    key = np.zeros(len(some), np.uint64)
                    for factor in factors[band * rows : (band + 1) * rows]:
                        key = mix(key + np.minimum.reduceat(items * factor, of[some]))
                    found[texts.first + some, band] = key
                filled[texts.first + some] = True
            offsets = np.concatenate([[0], np.cumsum(filled * bands)]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(found[filled].ravel().view(np.int64)))
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], lists], ["doc_id", "text_key", "bands"])

    return inputs.mapInArrow(run, inputs.select("doc_id", "text_key").schema.add("bands", ArrayType(LongType())))


def _compare(group: pa.Table, threshold: float, bands: int) -> dict[str, np.ndarray]:
    """Linked texts of one unit of work: number of linked documents, and the smallest text reached."""
    # Repeated rows of a table bring a text more than once.
    _, once = np.unique(group.column("text_no").to_numpy(), return_index=True)
    group = group.take(pa.array(once)).combine_chunks()
    column = lambda name: group.column(name).to_numpy()
    text, copies, block = column("text_no"), column("copies"), column("block")
    low, high, band = (int(group.column(name)[0].as_py()) for name in ("low", "high", "band"))
    sets = []
    for texts in slices(group.column("body")):
        items, of = shingles(texts)
        sets += [np.unique(items[a:b]) for a, b in zip(of, of[1:])]
    size = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), size)
    _, item, held = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = held[item] > 1
    owner, item = owner[shared], (np.cumsum(held > 1) - 1)[item[shared]]
    both = np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(item, kind="stable")
    owner, item = owner[order], item[order]
    step = 1 << 12
    for start in range(0, int(item[-1]) + 1 if len(item) else 0, step):
        a, b = np.searchsorted(item, [start, start + step])
        has = np.zeros((len(sets), min(step, int(item[b - 1]) - start + 1)), np.float32)
        has[owner[a:b], item[a:b] - start] = 1
        both += has @ has.T
    linked = both >= threshold * (size[:, None] + size[None, :] - both) - 1e-3
    linked &= (block[:, None] == low) & (block[None, :] == high) if low < high else np.triu(np.ones_like(linked), 1)
    left, right = np.nonzero(linked & (text[:, None] != text[None, :]))
    # A pair that meets in several buckets counts in the first.
    buckets = np.zeros((len(sets), bands), np.int64)
    kept = group.column("buckets").combine_chunks() if isinstance(group.column("buckets"), pa.ChunkedArray) else group.column("buckets")
    each = kept.flatten()
    buckets[np.repeat(np.arange(len(sets)), kept.value_lengths().to_numpy()), each.field("band").to_numpy()] = each.field("bucket").to_numpy()
    earlier = (buckets[left, :band] == buckets[right, :band]) & (buckets[left, :band] != 0)
    fresh = ~earlier.any(axis=1)
    left, right = left[fresh], right[fresh]
    links = np.bincount(left, copies[right], len(sets)) + np.bincount(right, copies[left], len(sets))
    root = text.copy()
    while True:
        before = root.copy()
        np.minimum.at(root, left, root[right])
        np.minimum.at(root, right, root[left])
        if (root == before).all():
            break
    some = links > 0
    return {"text_no": text[some], "links": links[some].astype(np.int64), "root": root[some]}


def link_similar(docs: DataFrame, threshold: float = THRESHOLD, recall: float = 0.9999, block: int = BLOCK) -> DataFrame:
    """doc_id, class_id, n_links, text_key for every row of docs.

    n_links: other documents whose text is at least as similar as the threshold,
    copies included. class_id: the smallest doc_id that a chain of links leads
    to. Texts without words are alike to equal texts only. A null text counts as
    empty; a null doc_id gives way to any other as class_id.
    """
    bands, rows = choose_bands(threshold, recall)
    sketches = saved(sketch(docs, bands, rows), "similar_sketches")
    texts = saved(
        sketches.groupBy("text_key")
        .agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("copies"), F.first("bands").alias("bands"))
        .withColumn("text_no", F.monotonically_increasing_id()),
        "similar_texts",
    )
    in_bands = texts.select("text_no", F.posexplode("bands").alias("band", "hash"))
    # Bands often gather the same texts again; one bucket for each such group is enough.
    buckets = (
        in_bands.groupBy("band", "hash")
        .agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("text_no")).alias("members"))
        .where("n > 1")
        .groupBy("n", "members")
        .agg(F.min(F.struct("band", "hash")).alias("at"))
        .select("at.band", "at.hash", F.ceil(F.col("n") / block).cast("int").alias("blocks"))
    )
    bucket = F.struct("band", F.xxhash64("band", "hash").alias("bucket"), "blocks")
    members = in_bands.join(buckets, ["band", "hash"]).groupBy("text_no").agg(F.collect_list(bucket).alias("buckets"))
    members = saved(members.join(texts.select("text_no", "text_key", "first_id", "copies"), "text_no"), "similar_members")

    body = F.coalesce("text", F.lit(""))
    bodies = docs.select(F.col("doc_id").alias("body_id"), F.md5(body).alias("body_key"), body.alias("body"))
    opened = members.join(bodies, (F.col("text_key") == F.col("body_key")) & F.col("first_id").eqNullSafe(F.col("body_id")))
    own = F.pmod(F.xxhash64("text_no"), F.col("at.blocks")).cast("int")
    work = (
        opened.select("text_no", "copies", "body", "buckets", F.explode("buckets").alias("at"))
        .withColumn("block", own)
        .select("*", F.explode(F.sequence(F.lit(0), F.col("at.blocks") - 1)).alias("other"))
        .select(
            F.col("at.bucket").alias("bucket"),
            F.least("block", "other").alias("low"),
            F.greatest("block", "other").alias("high"),
            F.col("at.band").alias("band"),
            "block",
            "text_no",
            "copies",
            "buckets",
            "body",
        )
    )
    unit = ["bucket", "low", "high"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _groups(batches, unit):
            if group.num_rows > 1:
                yield pa.RecordBatch.from_pydict(_compare(group, threshold, bands))

    found = saved(
        work.repartition(*unit).sortWithinPartitions(*unit).mapInArrow(compare, "text_no long, links long, root long"),
        "similar_links",
    )
    counts = found.groupBy("text_no").agg(F.sum("links").alias("links"))
    roots = components(found.select(F.col("text_no").alias("a"), F.col("root").alias("b")))
    placed = (
        texts.select("text_no", "text_key", "first_id", "copies")
        .join(counts, "text_no", "left")
        .join(roots.withColumnRenamed("node", "text_no"), "text_no", "left")
        .withColumn("root", F.coalesce("root", "text_no"))
    )
    classes = placed.groupBy("root").agg(F.min("first_id").alias("class_id"))
    answer = placed.join(classes, "root").select(
        "text_key", "class_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    )
    return sketches.select("doc_id", "text_key").join(answer, "text_key").select("doc_id", "class_id", "n_links", "text_key")


def _groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Runs of rows with equal keys, also where a run spans batches."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        columns = [batch.column(key).to_numpy() for key in keys]
        cut = np.zeros(batch.num_rows, bool)
        for column in columns:
            cut[1:] |= column[1:] != column[:-1]
        starts = [0, *np.flatnonzero(cut), batch.num_rows]
        for a, b in zip(starts, starts[1:]):
            if a == b:
                continue
            key = tuple(column[a] for column in columns)
            if held and key != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(a, b - a))
            last = key
    if held:
        yield pa.Table.from_batches(held)


def drop_similar(docs: DataFrame) -> DataFrame:
    """docs with one document of each class: the one that names it, all columns kept.

    Rows that repeat this document's doc_id and text stay with it.
    """
    key = F.concat_ws(":", F.col("doc_id").cast("string"), F.col("text_key"))
    kept = link_similar(docs).where("doc_id <=> class_id").select(key.alias("kept_key")).distinct()
    own_key = F.concat_ws(":", F.col("doc_id").cast("string"), F.md5(F.coalesce("text", F.lit(""))))
    keyed = docs.select(own_key.alias("kept_key"), F.struct("*").alias("row"))
    return keyed.join(kept, "kept_key", "left_semi").select("row.*")


def similarity_join_query(spark, folder: str) -> DataFrame:
    return link_similar(read_table(spark, folder, "documents"))
