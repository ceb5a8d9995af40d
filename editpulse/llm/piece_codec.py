"""SentencePiece BPE encoding and decoding by suffix-array matching.

A batch's new words are laid end to end and their suffixes sorted. A binary
search for every piece of the vocabulary then gives all its occurrences. These
are edges from one position to another; taken by end position, each position
keeps the one edge with which merging would leave its last piece. The result is
the same ids as merging step by step.
"""

import heapq
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructType

from editpulse.llm.tables import read_table
from editpulse.llm.textbytes import RollingHash, Texts, mix, runs, slices

SEPARATOR = 0x2581
MODEL_FILE = "piece_bpe_32k.model"
NEVER = 1 << 40
#: Text that is encoded at a time.
BATCH_BYTES = 2 << 20
#: Words an encoder remembers before it starts afresh.
KNOWN_WORDS = 2_000_000


class Vocabulary:
    """A model's pieces as arrays, and how merging builds each piece.

    Reads BPE models that leave the text as it is but for the separator in place
    of spaces and at the start.
    """

    def __init__(self, model_file: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        probe = "a   bＡ\n"
        if model.normalize(probe) != "▁" + probe.replace(" ", "▁"):
            raise ValueError("the model changes texts before encoding; only plain models are supported")
        ids = range(model.get_piece_size())
        self.pieces = [model.id_to_piece(i) for i in ids]
        special = [model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i) for i in ids]
        self.unknown = model.unk_id()
        self.byte_ids = {int(self.pieces[i][3:5], 16): i for i in ids if model.is_byte(i)}
        self.ids = {p: i for i, p in enumerate(self.pieces) if not special[i]}
        if any("▁" in piece.lstrip("▁") for piece in self.ids):
            raise ValueError("the model has pieces that span words")
        order = sorted({-model.get_score(i) for i in self.ids.values()})
        place = {score: k for k, score in enumerate(order)}
        self.priority = {i: place[-model.get_score(i)] for i in self.ids.values()}
        self.length = np.array([0 if special[i] else len(self.pieces[i]) for i in ids])
        self._build_merges()
        raw = [
            bytes([int(p[3:5], 16)]) if model.is_byte(i) else b"" if model.is_control(i) else p.replace("▁", " ").encode()
            for i, p in enumerate(self.pieces)
        ]
        self.raw = np.frombuffer(b"".join(raw), np.uint8)
        self.raw_start = np.cumsum([0, *map(len, raw)])

    def _build_merges(self) -> None:
        """born: when merging makes a piece (-1: a character); left and right: from which two."""
        n = len(self.pieces)
        self.born, self.left, self.right = np.full(n, -1), np.full(n, -1), np.full(n, -1)
        held: dict[int, int] = {}
        for piece in self.ids.values():
            held[self.priority[piece]] = held.get(self.priority[piece], 0) + (self.length[piece] > 1)
        keys, when = [], []
        self.plain = np.zeros(n, bool)
        self.odd = np.zeros(n, bool)
        for text, piece in sorted(self.ids.items(), key=lambda item: len(item[0])):
            for cut in range(1, len(text)):
                pair = self.ids.get(text[:cut]), self.ids.get(text[cut:])
                if None not in pair:
                    keys.append(pair[0] * n + pair[1])
                    when.append(self.priority[piece])
            if len(text) == 1:
                self.plain[piece] = True
                continue
            built = self.merge(text, steps := [])
            if len(built) > 1:
                continue  # merging never makes it
            self.born[piece], (self.left[piece], self.right[piece]) = self.priority[piece], steps[-1]
            parts = [p for p in steps[-1] if self.length[p] > 1]
            # The lattice needs pieces made one after another, in order of priority.
            self.odd[piece] = held[self.priority[piece]] > 1 or any(
                self.odd[p] or self.priority[p] >= self.priority[piece] for p in parts
            )
            self.plain[piece] = not self.odd[piece]
        order = np.argsort(keys)
        self.merge_keys, self.merge_when = np.array(keys, np.int64)[order], np.array(when, np.int64)[order]

    def merge(self, text: str, steps: list | None = None) -> list[int]:
        """Pieces of a text of known characters, merged one by one: best score first, then leftmost."""
        parts: list[int | None] = [self.ids[c] for c in text]
        ends = list(range(1, len(text) + 1))
        starts = list(range(-1, len(text) - 1))
        queue: list[tuple[int, int, int, int, int]] = []

        def offer(i: int) -> None:
            j = ends[i]
            if i >= 0 and j < len(text):
                whole = self.ids.get(self.pieces[parts[i]] + self.pieces[parts[j]])
                if whole is not None:
                    heapq.heappush(queue, (self.priority[whole], i, parts[i], parts[j], whole))

        for i in range(len(text) - 1):
            offer(i)
        while queue:
            _, i, a, b, whole = heapq.heappop(queue)
            j = ends[i]
            if parts[i] != a or j >= len(text) or parts[j] != b:
                continue
            if steps is not None:
                steps.append((a, b))
            parts[i], parts[j], ends[i] = whole, None, ends[j]
            if ends[i] < len(text):
                starts[ends[i]] = i
                offer(i)
            if starts[i] >= 0:
                offer(starts[i])
        return [p for p in parts if p is not None]


class Encoder:
    def __init__(self, vocabulary: Vocabulary):
        v = self.vocabulary = vocabulary
        letters = sorted(ord(c) for c in v.ids if len(c) == 1)
        self.letter = np.zeros(0x110000, np.uint16)
        self.letter[letters] = np.arange(1, len(letters) + 1)
        self.bits = int(len(letters) + 1).bit_length()
        self.per_key = 63 // self.bits
        self.searched = np.flatnonzero(v.plain | v.odd)
        longest = int(v.length[self.searched].max())
        self.levels = -(-longest // self.per_key)
        text = np.zeros((len(self.searched), self.levels * self.per_key), np.int64)
        for row, piece in enumerate(self.searched):
            codes = [ord(c) for c in v.pieces[piece]]
            text[row, : len(codes)] = self.letter[codes]
        self.low = self._pack(text.reshape(len(text), self.levels, self.per_key))
        self.depth = (v.length[self.searched] - 1) // self.per_key
        used = v.length[self.searched] - self.depth * self.per_key
        self.width = np.int64(1) << (self.bits * (self.per_key - used)).astype(np.int64)
        self._forget()
        self.fits_key = np.zeros(1 << 21, np.int64)
        self.fits_value = np.zeros(1 << 21, bool)

    def _forget(self) -> None:
        """Words met so far, by hash: where their ids begin in self.known_ids, and how many there are."""
        self.known = np.zeros(0, np.uint64)
        self.known_begin, self.known_count = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.known_ids = np.zeros(0, np.int32)

    def _pack(self, letters: np.ndarray) -> np.ndarray:
        key = np.zeros(letters.shape[:-1], np.int64)
        for k in range(self.per_key):
            key = (key << self.bits) | letters[..., k]
        return key

    def edges(self, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(start, piece) of every occurrence of every piece in the letters."""
        n = len(letters)
        padded = np.concatenate([letters.astype(np.int64), np.zeros(self.levels * self.per_key, np.int64)])
        one = np.zeros(n + (self.levels - 1) * self.per_key, np.int64)
        for k in range(self.per_key):
            one = (one << self.bits) | padded[k : k + len(one)]
        keys = [one[level * self.per_key : level * self.per_key + n] for level in range(self.levels)]
        last_letter = (1 << self.bits) - 1
        for level in range(1, self.levels):  # what follows a gap does not matter
            keys[level] = np.where(keys[level - 1] & last_letter, keys[level], 0)
        suffixes = self._sort(keys)
        starts, pieces = [], []
        rank, piece_rank = np.zeros(n, np.int64), np.zeros(len(self.searched), np.int64)
        for level in range(self.levels):
            key = keys[level][suffixes]
            if level == 0:
                change = np.append(True, key[1:] != key[:-1])
                seen, index = key[change], np.cumsum(change) - 1
            else:  # longer pieces only occur where the word goes on
                suffixes, rank, key = suffixes[key > 0], rank[key > 0], key[key > 0]
                seen, index = np.unique(key, return_inverse=True)
            if not len(key):
                break
            base = len(seen) + 1
            joint = rank * base + index
            alive, first = piece_rank >= 0, self.low[:, level]
            at = piece_rank * base + np.searchsorted(seen, first)
            here = np.flatnonzero(alive & (self.depth == level))
            upto = piece_rank[here] * base + np.searchsorted(seen, (first + self.width)[here])
            low, high = np.searchsorted(joint, at[here]), np.searchsorted(joint, upto)
            group, place = runs(np.maximum(0, high - low))
            starts.append(suffixes[low[group] + place])
            pieces.append(self.searched[here[group]])
            # Longer pieces go on among the suffixes that share all keys so far.
            change = np.append(True, joint[1:] != joint[:-1])
            distinct, rank = joint[change], np.cumsum(change) - 1
            whole = np.minimum(np.searchsorted(seen, first), len(seen) - 1)
            place = np.minimum(np.searchsorted(distinct, at), len(distinct) - 1)
            piece_rank = np.where(alive & (seen[whole] == first) & (distinct[place] == at), place, -1)
        return np.concatenate(starts), np.concatenate(pieces)

    def _sort(self, keys: list[np.ndarray]) -> np.ndarray:
        """Suffixes in order: by the first key, then each run of equal ones by the next."""
        order = np.argsort(keys[0])
        first = keys[0][order]
        tied = np.zeros(len(order), bool)
        same = first[1:] == first[:-1]
        tied[1:] = same
        tied[:-1] |= same
        # Keys that end in a gap hold the whole rest of their word.
        tied &= (first & ((1 << self.bits) - 1)) > 0
        rest = np.flatnonzero(tied)
        inner = order[rest]
        order[rest] = inner[np.lexsort([*(key[inner] for key in keys[:0:-1]), first[rest]])]
        return order

    def fits(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether merging a text that ends in piece a and goes on with b leaves both whole."""
        key = a * np.int64(len(self.vocabulary.pieces)) + b + 1
        slot = (mix(key.astype(np.uint64)) & np.uint64(len(self.fits_key) - 1)).astype(np.int64)
        new = np.flatnonzero(self.fits_key[slot] != key)
        result = self.fits_value[slot]
        if len(new):
            result[new] = self._undo(a[new], b[new])
            # Two new pairs can share a slot; the later then keeps it with its own answer.
            order = np.argsort(slot[new], kind="stable")
            last = order[np.append(slot[new][order][1:] != slot[new][order][:-1], True)]
            self.fits_key[slot[new][last]] = key[new][last]
            self.fits_value[slot[new][last]] = result[new][last]
        return result

    def _undo(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Undoes the merges inside a and b, latest first, looking for one across their border that came earlier."""
        v, good = self.vocabulary, np.ones(len(a), bool)
        left, right, at = a.copy(), b.copy(), np.arange(len(a))
        limit = np.full(len(a), NEVER)
        while len(at):
            key = left * np.int64(len(v.pieces)) + right
            place = np.minimum(np.searchsorted(v.merge_keys, key), len(v.merge_keys) - 1)
            crosses = (v.merge_keys[place] == key) & (2 * v.merge_when[place] < limit)
            good[at[crosses]] = False
            born_left, born_right = v.born[left], v.born[right]
            on = ~crosses & ((born_left >= 0) | (born_right >= 0))
            left, right, at, born_left, born_right = left[on], right[on], at[on], born_left[on], born_right[on]
            # Of equal merges the left one comes first, so the right one is undone first.
            undo_left = born_left > born_right
            limit = np.where(undo_left, 2 * born_left, 2 * born_right + 1)
            left, right = np.where(undo_left, v.right[left], left), np.where(undo_left, right, v.left[right])
        return good

    def encode_words(self, codes: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pieces of known words laid end to end with a gap after each, and each word's first piece."""
        v, stop = self.vocabulary, np.append(start[1:], len(codes)) - 1
        where, piece = self.edges(self.letter[codes])
        end = where + v.length[piece]
        word = np.repeat(np.arange(len(start)), stop + 1 - start)[where]
        last = np.full(len(codes) + 1, -1)
        odd = np.unique(word[v.odd[piece]])
        offset = end - start[word]
        order = np.argsort(offset.astype(np.uint16) if offset.max(initial=0) < 1 << 16 else offset, kind="stable")
        where, piece, end, offset, word = where[order], piece[order], end[order], offset[order], word[order]
        steps = np.flatnonzero(np.append(True, offset[1:] != offset[:-1])) if len(offset) else []
        for a, b in zip(steps, [*steps[1:], len(offset)]):
            before, now = last[where[a:b]], piece[a:b]
            inner = where[a:b] > start[word[a:b]]
            good = ~inner
            asked = np.flatnonzero(inner & (before >= 0))
            good[asked] = self.fits(before[asked], now[asked])
            last[end[a:b][good]] = now[good]
        final = np.zeros(len(codes) + 1, bool)
        plain = np.ones(len(start), bool)
        plain[odd] = False
        at, home = stop[plain], start[plain]
        while len(at):
            final[at] = True
            at = at - v.length[last[at]]
            on = at > home
            at, home = at[on], home[on]
        for k in odd:  # pieces of equal score: merge step by step
            parts = np.array(v.merge(codes[start[k] : stop[k]].astype(np.uint32).tobytes().decode("utf-32-le")))
            ends = start[k] + np.cumsum(v.length[parts])
            final[ends], last[ends] = True, parts
        ends = np.flatnonzero(final)
        return last[ends], np.append(np.searchsorted(ends, start, "right"), len(ends))

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all texts, and where each text's ids start and end."""
        v, raw = self.vocabulary, texts.data
        codes = np.frombuffer(raw.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
        chars = np.concatenate([[0], np.cumsum((raw & 0xC0) != 0x80)])[texts.offsets]
        filled = np.flatnonzero(np.diff(chars))
        if not len(filled):
            return np.zeros(0, np.int32), np.zeros(len(chars), np.int64)
        codes = np.insert(np.where(codes == 0x20, SEPARATOR, codes), chars[filled], SEPARATOR)
        chars = chars + np.concatenate([[0], np.cumsum(np.diff(chars) > 0)])
        known = self.letter[codes] > 0
        opens = np.ones(len(codes), bool)
        opens[1:] = (codes[1:] == SEPARATOR) & (codes[:-1] != SEPARATOR) | ~known[1:] | ~known[:-1]
        opens[chars[:-1][filled]] = True
        start = np.flatnonzero(opens)
        stop = np.append(start[1:], len(codes))
        words, first, which = np.unique(RollingHash(codes).ranges(start, stop), return_index=True, return_inverse=True)
        if len(self.known) > KNOWN_WORDS:
            self._forget()
        place = np.searchsorted(self.known, words)
        new = np.ones(len(words), bool)
        inside = place < len(self.known)
        new[inside] = self.known[place[inside]] != words[inside]
        self._learn(codes, start[first[new]], stop[first[new]], known, words[new])
        place = np.searchsorted(self.known, words)[which]
        counts = self.known_count[place]
        group, at = runs(counts)
        return (
            self.known_ids[self.known_begin[place][group] + at],
            np.concatenate([[0], np.cumsum(counts)])[np.searchsorted(start, chars)],
        )

    def _learn(self, codes: np.ndarray, start: np.ndarray, stop: np.ndarray, known: np.ndarray, names: np.ndarray) -> None:
        """Encodes new words, each from start to stop in codes, and remembers them under their hashes."""
        if not len(names):
            return
        v, length, counts = self.vocabulary, stop - start, np.zeros(len(names), np.int64)
        strange, usual = np.flatnonzero(~known[start]), np.flatnonzero(known[start])
        ids = [self.known_ids]
        if len(usual):
            group, place = runs(length[usual] + 1)
            source = np.minimum(start[usual][group] + place, len(codes) - 1)
            laid = np.where(place < length[usual][group], codes[source], 0)
            found, of = self.encode_words(laid, np.cumsum(length[usual] + 1) - length[usual] - 1)
            ids.append(found.astype(np.int32))
            counts[usual] = np.diff(of)
        for k in strange:
            spelt = chr(int(codes[start[k]])).encode()
            ids.append(np.array([v.byte_ids[b] for b in spelt] if v.byte_ids else [v.unknown], np.int32))
            counts[k] = len(ids[-1])
        order = np.concatenate([usual, strange])
        begin = np.zeros(len(names), np.int64)
        begin[order] = len(self.known_ids) + np.cumsum(counts[order]) - counts[order]
        at = np.searchsorted(self.known, names)
        self.known_ids = np.concatenate(ids)
        self.known = np.insert(self.known, at, names)
        self.known_begin = np.insert(self.known_begin, at, begin)
        self.known_count = np.insert(self.known_count, at, counts)


def decode(vocabulary: Vocabulary, ids: np.ndarray, of: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of the texts that the ids stand for, and where each starts and ends."""
    v = vocabulary
    group, place = runs(np.diff(v.raw_start)[ids])
    data = v.raw[v.raw_start[ids[group]] + place]
    bounds = np.searchsorted(group, of)
    # Encoding puts one separator before each text.
    first = bounds[:-1][np.diff(bounds) > 0]
    first = first[data[first] == 0x20]
    keep = np.ones(len(data), bool)
    keep[first] = False
    return data[keep], np.concatenate([[0], np.cumsum(keep)])[bounds]


def encode_texts(docs: DataFrame, model_file: str, keep: list[str]) -> DataFrame:
    """The columns in keep, token_ids, n_tokens, and decoded: the text read back from the ids.

    The ids are those of the model's own encoder. A null or empty text has no
    ids. decoded equals the text, except that a separator character in the text
    (U+2581) comes back as a space, as in every SentencePiece model.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Vocabulary(model_file))
    inputs = docs.select(*keep, F.col("text").alias("encoded_text"))
    added = StructType().add("token_ids", ArrayType(IntegerType())).add("n_tokens", "long").add("decoded", "string")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(shared.value)
        for batch in batches:
            for texts in slices(batch.column("encoded_text"), BATCH_BYTES):
                ids, of = encoder.encode(texts)
                data, bounds = decode(shared.value, ids, of)
                rows = len(of) - 1
                lists = pa.ListArray.from_arrays(pa.array(of.astype(np.int32)), pa.array(ids))
                back = pa.StringArray.from_buffers(rows, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data))
                same = batch.slice(texts.first, rows).columns[:-1]
                yield pa.RecordBatch.from_arrays(
                    [*same, lists, pa.array(np.diff(of)), back], [*keep, "token_ids", "n_tokens", "decoded"]
                )

    return inputs.mapInArrow(run, StructType(inputs.select(*keep).schema.fields + added.fields))


def piece_codec_query(spark, folder: str, model_file: str | None = None) -> DataFrame:
    """model_file defaults to the 32k BPE model in the folder TOKENIZER_DIR."""
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    return encode_texts(read_table(spark, folder, "documents"), model_file, ["doc_id"])
