"""Feed ingest: frame parsing, message and JSON filters, article-edit filter.

Frame texts below are made up for the tests.
"""

import json
import math

import pyarrow.parquet as pq
import pytest

from editpulse.operators import ingest
from tests.compare import assert_same


def _frames(spark, blocks):
    return spark.createDataFrame([(i, b) for i, b in enumerate(blocks)], "frame_seq long, block string")


def test_frame_scan_rules(spark):
    blocks = [
        "event: message\nid: 1\ndata: {\"a\":1}",
        "data: {\"a\":1}",  # no event line: a message
        "event:message\ndata:x",  # no space after the colon
        ": heartbeat",
        "event: message\r\ndata: one\r\ndata: two\r",  # CRLF line ends
        "event: error\ndata: oops",
        "event: message\ndata",  # a line without a colon: empty value
        "event: a\nevent: b\ndata:  two spaces",
        "retry: 5\nfoo: bar\ndata: kept: colon",
    ]
    got = {r.frame_seq: (r.event, r.data) for r in ingest.frame_scan(_frames(spark, blocks)).collect()}
    assert got == {
        0: ("message", '{"a":1}'),
        1: ("message", '{"a":1}'),
        2: ("message", "x"),
        3: ("message", ""),
        4: ("message", "one\ntwo"),
        5: ("error", "oops"),
        6: ("message", ""),
        7: ("b", " two spaces"),
        8: ("message", "kept: colon"),
    }


ARTICLE_CASES = [
    ('{"type":"new","namespace":0}', True),
    ('{"type":"edit"}', True),
    ('{"type":"edit","namespace":0.0}', True),
    ('{"type":"edit","namespace":-0.0}', True),
    ('{"type":"edit","namespace":false}', True),
    ('{"type":"edit","namespace":null}', False),
    ('{"type":"edit","namespace":"0"}', False),
    ('{"type":"edit","namespace":true}', False),
    ('{"type":"edit","namespace":1}', False),
    ('{"type":"log","namespace":0}', False),
    ('{"type":"Edit"}', False),
    ('{"type":["edit"]}', False),
    ("{bad", False),
    ("[1]", False),
    ('"edit"', False),
    (' {"type":"edit"} ', True),
    ('{"type":"edit"} x', False),
]


def test_article_filter(spark):
    frames = _frames(spark, [f"event: message\ndata: {d}" for d, _ in ARTICLE_CASES])
    kept = {r.frame_seq for r in ingest.article_edits(ingest.messages(ingest.frame_scan(frames))).collect()}
    assert kept == {i for i, (_, ok) in enumerate(ARTICLE_CASES) if ok}


def test_payload_validity(spark):
    cases = ["null", "[1]", '"s"', "  1  ", "{bad", "1 2", "", '{"a":1}\n{"b":2}', "tru"]
    rows = spark.createDataFrame([(i, d) for i, d in enumerate(cases)], "frame_seq long, data string")
    kept = {r.frame_seq for r in ingest.payloads(rows).collect()}
    assert kept == {0, 1, 2, 3}


def test_ping_frames_are_dropped(spark):
    frames = _frames(spark, ['event: ping\ndata: {"type":"edit","namespace":0}'])
    assert ingest.kept_payloads(frames).count() == 0


def _brute_force_scan(block):
    event, data = None, []
    for line in block.split("\n"):
        if line.endswith("\r"):
            line = line[:-1]
        if line.startswith(":"):
            continue
        field, _, value = line.partition(":")
        if value.startswith(" "):
            value = value[1:]
        if field == "event":
            event = value
        elif field == "data":
            data.append(value)
    return event or "message", "\n".join(data)


def _strict_json(text):
    def no_constants(name):
        raise ValueError(name)

    return json.loads(text, parse_constant=no_constants)


def _is_zero(ns):
    return isinstance(ns, (int, float)) and not isinstance(ns, bool) and ns == 0 or ns is False


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_kept_payloads_match_brute_force(spark, data_root, sf):
    folder = f"{data_root}/{sf}"
    expected = {}
    for row in pq.read_table(f"{folder}/feed_frames.parquet", columns=["frame_seq", "block"]).to_pylist():
        seq, block = row["frame_seq"], row["block"]
        event, data = _brute_force_scan(block)
        if event != "message" or data == "":
            continue
        try:
            obj = _strict_json(data)
        except ValueError:
            continue
        if isinstance(obj, float) and math.isinf(obj):
            continue
        if not isinstance(obj, dict) or obj.get("type") not in ("edit", "new"):
            continue
        if "namespace" in obj and not _is_zero(obj["namespace"]):
            continue
        expected[seq] = data.replace("\r", "").replace("\n", "")
    got = {r.frame_seq: r.value for r in ingest.kept_payloads(ingest.read_frames(spark, folder)).collect()}
    assert got == expected


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("which", ["scan", "messages"])
def test_frames_match_duckdb(spark, data_root, sf, which):
    folder = f"{data_root}/{sf}"
    frames = ingest.read_frames(spark, folder)
    if which == "scan":
        assert_same(ingest.frame_scan(frames), ingest.FEED_FRAME_SCAN_SQL, folder, ("feed_frames",))
    else:
        assert_same(ingest.messages(ingest.frame_scan(frames)), ingest.FEED_MESSAGES_SQL, folder, ("feed_frames",))


def test_read_feed_log(spark, scratch):
    from editpulse.sources.feed_log import read_feed_log

    # A made-up recorded feed: a heartbeat, two messages (one split over two
    # data lines) and an error event.
    log = (
        ": ok\n\n"
        'event: message\nid: 1\ndata: {"type":"edit",\ndata: "namespace":0}\n\n'
        "event: error\ndata: boom\n\n"
        'data: {"type":"new"}\n\n'
    )
    with open(f"{scratch}/feed.log", "w", encoding="utf-8") as f:
        f.write(log)
    frames = read_feed_log(spark, f"{scratch}/feed.log")
    got = [(r.event, r.data) for r in ingest.frame_scan(frames).orderBy("frame_seq").collect()]
    assert got == [
        ("message", ""),
        ("message", '{"type":"edit",\n"namespace":0}'),
        ("error", "boom"),
        ("message", '{"type":"new"}'),
    ]
    kept = [r.value for r in ingest.kept_payloads(frames).orderBy("frame_seq").collect()]
    assert kept == ['{"type":"edit","namespace":0}', '{"type":"new"}']


def test_feed_logs_are_read_in_order_of_names(spark, scratch):
    from editpulse.sources.feed_log import read_feed_log

    # Made-up frames; the second log is larger, so Spark reads it first.
    for name, numbers in (("a.log", range(3)), ("b.log", range(3, 400))):
        with open(f"{scratch}/{name}", "w") as log:
            log.write("".join(f"data: {n}\n\n" for n in numbers))
    frames = read_feed_log(spark, scratch).orderBy("frame_seq").collect()
    assert [f.block.strip() for f in frames] == [f"data: {n}" for n in range(400)]
