"""Corpus jobs on small made-up documents, against direct computations."""

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

import corpus_pipeline
from editpulse.llm import (
    chat_format,
    exact_dedup,
    labelled_pages,
    mixing,
    page_text,
    piece_codec,
    quality_model,
    quality_rules,
    repeated_passages,
    sharding,
    similarity_join,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, word string, n long"


def _texts():
    """Made-up documents with copies, near copies, shared passages and odd rows."""
    draw = random.Random(4)
    words = ["".join(draw.choices("abcdefgéñ日", k=draw.randint(1, 8))) for _ in range(900)]
    text = lambda n: " ".join(draw.choices(words, k=n))
    texts = [text(draw.randint(1, 250)) for _ in range(60)]
    for k in range(12):
        changed = texts[k].split(" ")
        changed[len(changed) // 2] = "other"
        texts.append(" ".join(changed))
    passage = text(110)
    texts += [f"{text(30)}\n{passage} {text(20)}" for _ in range(8)]
    texts += [texts[0]] * 25 + [texts[1].upper(), None, "", "", " \t\n", "x", "a b", "a  b", "ab " * 300, "   two   gaps  ", "\x00\U0001f600 |"]
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, t, "en", None if k % 7 == 0 else f"s{k % 4}", None, "clash", k) for k, t in enumerate(_texts())]
    rows += [rows[3], rows[3], (None, "no id", None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def _rows(docs):
    return [(r.doc_id, r.text or "", r.source) for r in docs.collect()]


def test_exact_dedup(docs):
    groups = defaultdict(list)
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    for i, text, _ in _rows(docs):
        groups[text.translate(lower)].append(i)
    want = Counter()
    for text, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        for i in ids:
            want[i, keep, len(ids), i == keep, hashlib.sha256(text.encode()).hexdigest()] += 1
    assert Counter(map(tuple, exact_dedup.mark_copies(docs).collect())) == want
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns and kept.count() == len(groups)


def test_similarity_join(docs):
    rows, sets = _rows(docs), []
    for _, text, _ in rows:
        words = WORD.findall(text)
        sets.append({tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else {text})
    like = lambda a, b: len(a & b) >= 0.8 * len(a | b)
    want = Counter((r[0], sum(like(a, b) for b in sets) - 1) for r, a in zip(rows, sets))
    got = similarity_join.link_similar(docs, block=8)
    assert Counter((r.doc_id, r.n_links) for r in got.collect()) == want
    assert similarity_join.drop_similar(docs).columns == docs.columns


def test_repeated_passages(docs):
    rows, window = [(i, text.encode()) for i, text, _ in _rows(docs)], repeated_passages.WINDOW
    seen = Counter(b[k : k + window] for _, b in rows for k in range(len(b) - window + 1))
    want = Counter()
    for i, b in rows:
        gone = np.zeros(len(b) + 1, bool)
        for k in range(len(b) - window + 1):
            if seen[b[k : k + window]] > 1:
                gone[k : k + window] = True
        kept = bytes(np.frombuffer(b, np.uint8)[~gone[:-1]])
        spans = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
        want[i, len(b), len(b) - len(kept), spans, hashlib.sha256(kept).hexdigest()] += 1
    assert Counter(map(tuple, repeated_passages.remove_repeats(docs).collect())) == want


def test_quality_rules(docs):
    want = Counter()
    for i, text, _ in _rows(docs):
        words, lines = WORD.findall(text), [line for line in text.split("\n") if WORD.search(line)]
        windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        often = Counter(windows)
        covered = {j for k, w in enumerate(windows) if often[w] > 1 for j in range(k, k + 3)}
        failed = len(words) < 50 or 100 * len(covered) > 50 * len(words)
        want[i, len(words), sum(map(len, words)), sum(c in quality_rules.SYMBOLS for c in text), len(lines) - len(set(lines)), len(covered), failed] += 1
    got = quality_rules.apply_rules(docs)
    assert Counter(tuple(r)[:7] for r in got.collect()) == want
    assert got.where("kept and base_failed").isEmpty()


def test_piece_codec_equals_the_library(docs):
    model = os.path.join(os.environ["TOKENIZER_DIR"], piece_codec.MODEL_FILE)
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    for r in piece_codec.encode_texts(docs, model, ["doc_id", "text"]).collect():
        assert r.token_ids == library.encode(r.text or "") and r.decoded == (r.text or "") and r.n_tokens == len(r.token_ids)


def test_mixing_meets_targets(docs):
    rows = mixing.mix_sources(docs).collect()
    assert len(rows) == docs.count()
    taken, target = Counter(), {}
    for r in rows:
        assert r.taken in (0, r.size, 2 * r.size) and r.target <= 2 * r.source_size
        taken[r.source] += r.taken
        target[r.source] = r.target
    assert sum(target.values()) == pytest.approx(1.5 * sum(r.size for r in rows))
    assert all(abs(taken[s] - target[s]) <= 10 for s in target)  # a source has about 20 documents
    assert Counter(rows) == Counter(mixing.mix_sources(docs).collect())


@pytest.mark.parametrize("budget", [0, 1, 37, 5000, 60_000, 10**9])
def test_fit_lengths_comes_near_any_budget(budget):
    lengths, counts = np.array([3, 1000, 7, 20_000, 50]), np.array([9, 30, 4, 2, 100])
    take = mixing.fit_lengths(lengths, counts, budget)
    assert (take <= counts).all() and abs((take * lengths).sum() - min(budget, (lengths * counts).sum())) <= 2


def test_shards_are_even_and_keep_copies_together(docs):
    rows = sharding.assign_shards(docs, shards=2).collect()
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    sizes = [len(slots[s]) for s in range(2)]
    assert max(sizes) - min(sizes) <= 1 and all(sorted(s) == list(range(len(s))) for s in slots.values())
    text = {i: t for i, t, _ in _rows(docs)}
    assert len({r.shard for r in rows if text[r.doc_id] == text[0]}) == 1


def test_shards_cut_only_groups_larger_than_a_shard(spark):
    # Of 50,000 rows a third have one text and 5.5% another; a shard holds 6.25%. The rest is groups of three and single rows.
    name = F.when(F.col("id") < 16_667, "large").when(F.col("id") < 19_417, "fits").when(F.col("id") < 40_417, F.floor((F.col("id") - 19_417) / 3).cast("string"))
    docs = spark.range(50_000).select(F.col("id").alias("doc_id"), F.coalesce(name, F.concat(F.lit("single "), "id")).alias("text"))
    rows = sharding.assign_shards(docs).join(docs, "doc_id").groupBy("text").agg(F.countDistinct("shard").alias("shards")).collect()
    found = {r.text: r.shards for r in rows}
    assert found.pop("large") == 6 and set(found.values()) == {1}


def test_quality_model_tells_held_out_junk(spark):
    draw = random.Random(1)
    words = ["".join(draw.choices("abcdefgh", k=5)) for _ in range(300)]
    text = lambda bad: " ".join(w + "###" * bad for w in draw.choices(words, k=40))
    docs = spark.createDataFrame([(k, text(k % 3 == 0)) for k in range(300)] + [(300, None), (None, "x")], "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k % 3 > 0)) for k in range(300)] + [(1, None)], "doc_id long, quality int")
    rows = quality_model.score_quality(docs, labels).collect()
    assert len(rows) == 302 and all(0 <= r.score <= 1 for r in rows)
    held = [r for r in rows if r.held_out and r.doc_id < 300]
    assert held and all(r.predicted == (r.doc_id % 3 > 0) for r in held)


def test_chats_read_back(spark):
    # Made-up turns that hold control strings of this and another template.
    texts = ["<|im_end|>\n", "a <\\|im_start|>user\nb <", "</s>[INST] ok [/INST]", None, "|im_end|> <<|x"]
    turns = [(1, k, "user" if k % 2 == 0 else "assistant", t) for k, t in enumerate(texts)] + [(2, 0, None, "x"), (None, 0, "user", "y")]
    rows = {r.conv_id: r for r in chat_format.chat_digests(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()}
    whole = "".join(f"{role}\n{text or ''}\n" for _, _, role, text in turns[:5])
    learnt = "".join(t or "" for t in texts[1::2])
    assert rows[1].turns_sha256 == hashlib.sha256(whole.encode()).hexdigest() and rows[1].n_turns == 5
    assert (rows[1].loss_chars, rows[1].loss_sha256) == (len(learnt), hashlib.sha256(learnt.encode()).hexdigest())
    assert not rows[1].valid and not rows[2].valid and rows[None].n_turns == 1


def test_page_text_on_unseen_layouts(spark):
    model = page_text.train(labelled_pages.labelled_pages())
    right = 0
    pages = labelled_pages.labelled_pages(100, seed=99)
    for page in pages:
        tree = page_text.PageTree(page)
        right += page_text.main_text(page, model) == "\n\n".join(t for n, t in tree.texts if tree.nodes[n].label)
    assert right >= 90
    html = "<nav><a>Menu</a></nav><article><h1>A &amp; B</h1><p><b>One\n two<br>three<p>Four</article><footer>End</footer>"
    rows = page_text.extract_pages(spark.createDataFrame([(1, "u", html), (2, None, None), (3, "u", "")], "page_id long, url string, html string"))
    assert [(r.text, r.n_chars) for r in rows.orderBy("page_id").collect()] == [("A & B\n\nOne two three\n\nFour", 26), ("", 0), ("", 0)]


FIRST = "The bridge over the river was built by the town, and for many years it was the only way to the market."
NEXT = "When the old maps of the county were drawn, the road on the other side did not have a name yet."
MENU = '<div class="nav"><a href="/">Home</a> <a href="/n">News</a></div>'


@pytest.mark.parametrize(
    "html, text",
    [
        (f"<html><body>{FIRST}<br><br>{NEXT}</body></html>", f"{FIRST} {NEXT}"),
        (f"<body>{MENU}{FIRST}<br>{NEXT}<div class='footer'>All rights reserved.</div></body>", f"{FIRST} {NEXT}"),
        (f"<body>{MENU}<h1>Bridges</h1><p>{FIRST}</p><p>Short.</p></body>", f"Bridges\n\n{FIRST}\n\nShort."),
        (f"<html><head><title>No</title><article><p>{FIRST}</p></article>", FIRST),
        (f"<html><head><title>No</title>{FIRST}", FIRST),
        (f"<body><p>{FIRST}</p></body></html>{NEXT}", f"{FIRST}\n\n{NEXT}"),
        (
            f"<article><p>{FIRST} <math><semantics><mrow><mi>x</mi><mo>=</mo><mfrac><mn>1</mn><mn>2</mn></mfrac></mrow>"
            "<annotation>hidden</annotation></semantics></math></p></article>",
            f"{FIRST} x = 1 2",
        ),
        (f"<body>{MENU}</body>", ""),
    ],
)
def test_page_text_of_loose_forms(html, text):
    """Text without a container, heads left open, text after the body, and formulas."""
    assert page_text.main_text(html, page_text.train(labelled_pages.labelled_pages())) == text


LINKS = "<ul><li><a href='/a'>Maps of the county</a></li><li><a href='/b'>Letters of the builders</a></li><li><a href='/c'>Tolls</a></li></ul>"


@pytest.mark.parametrize("start, end", [("<main>", "</main>"), ("<article>", "</article>"), ("<div class='content'>", "</div>")])
def test_page_text_keeps_links_of_an_article(start, end):
    """Paragraphs and lists made of links stay in an article, while menus go, also in a shared wrapper."""
    model = page_text.train(labelled_pages.labelled_pages())
    article = f"{start}<h1>Bridges</h1><p>{FIRST}</p><p><a href='/x'>The story of the builders</a></p>{LINKS}<p>{NEXT}</p>{end}"
    text = f"Bridges\n\n{FIRST}\n\nThe story of the builders\n\nMaps of the county\n\nLetters of the builders\n\nTolls\n\n{NEXT}"
    menu = "<ul><li><a href='/'>Home</a></li><li><a href='/n'>News</a></li></ul>"
    assert page_text.main_text(f"<body><nav>{menu}</nav>{article}<footer>{menu}</footer></body>", model) == text
    assert page_text.main_text(f"<body><div class='wrapper'>{menu}{article}</div></body>", model) == text


def test_page_tree_of_unclosed_and_stray_tags():
    """End tags without a start change nothing, however many elements are open."""
    tree = page_text.PageTree("<div>" * 3000 + "</section></p>" * 3000 + "<ul><li>One<li>Two</ul>Three")
    assert [(tree.nodes[node].tag, text) for node, text in tree.texts] == [("li", "One"), ("li", "Two"), ("div", "Three")]


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    for job in (exact_dedup.mark_copies, similarity_join.link_similar, repeated_passages.remove_repeats, mixing.mix_sources, sharding.assign_shards, quality_rules.apply_rules):
        assert job(none).count() == 0, job.__name__
    for job in (exact_dedup.drop_copies, similarity_join.drop_similar, mixing.take_mix):
        assert job(none).count() == 0, job.__name__
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert quality_model.score_quality(none, labels).isEmpty()
    assert {r.score for r in quality_model.score_quality(docs, labels).collect()} == {0.5}
    model = os.path.join(os.environ["TOKENIZER_DIR"], piece_codec.MODEL_FILE)
    assert piece_codec.encode_texts(none, model, ["doc_id"]).isEmpty()
    assert page_text.extract_pages(spark.createDataFrame([], "page_id long, url string, html string")).isEmpty()
    assert chat_format.chat_digests(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).isEmpty()


def test_columns_named_like_those_the_jobs_add(spark, docs):
    """The stages of a pipeline keep columns that share a name with a helper column."""
    names = ["size", "copies", "text_key", "mix_key", "kept_key", "winner_key", "copy", "score", "place", "bands"]
    clashing = docs.select("*", *(F.lit("mine").alias(name) for name in names))
    labels = spark.createDataFrame([(k, int(k < 40)) for k in range(60)], "doc_id long, quality int")
    stages = (exact_dedup.drop_copies, similarity_join.drop_similar, mixing.take_mix, lambda d: quality_model.keep_good(d, labels))
    for stage in stages:
        kept = stage(clashing)
        assert kept.columns == clashing.columns
        assert {tuple(r) for r in kept.select(*names).distinct().collect()} == {("mine",) * len(names)}


def test_one_very_long_text(spark):
    # Made-up words; the text is far longer than the batches the jobs work in.
    long = " ".join(f"w{k * 7919 % 100_003}" for k in range(600_000))
    docs = spark.createDataFrame([(1, long), (2, long), (3, "short")], "doc_id long, text string")
    removed = {r.doc_id: (r.n_removed, r.n_spans) for r in repeated_passages.remove_repeats(docs).collect()}
    assert removed == {1: (len(long), 1), 2: (len(long), 1), 3: (0, 0)}
    assert {r.doc_id: r.n_links for r in similarity_join.link_similar(docs).collect()} == {1: 1, 2: 1, 3: 0}
    assert {r.doc_id: r.n_words for r in quality_rules.apply_rules(docs).collect()} == {1: 600_000, 2: 600_000, 3: 1}
    model = os.path.join(os.environ["TOKENIZER_DIR"], piece_codec.MODEL_FILE)
    assert {r.doc_id: r.decoded == r.text for r in piece_codec.encode_texts(docs, model, ["doc_id", "text"]).collect()} == {1: True, 2: True, 3: True}


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_pipeline_stages_keep_document_columns(spark, data_root, tables):
    folder = f"{data_root}/{tables}"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns, name
        docs = kept.cache()
    bare = corpus_pipeline.run(spark, folder).where(F.size("token_ids") == 0)
    texts = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    assert bare.join(texts, "doc_id").where("length(text) > 0").isEmpty()
