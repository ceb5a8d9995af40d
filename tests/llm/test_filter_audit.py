"""The filter audit against running every order of the filters over made-up documents."""

import itertools
import math
import random
import re
from collections import Counter, defaultdict

from editpulse.llm import filter_audit

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def failures(docs):
    """Per document: its source, the letters of the filters it fails, and its id."""
    found = []
    for i, text, source in docs:
        text = text or ""
        words = WORD.findall(text)
        failed = {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
            "D": re.search(r"[#$%&*|]", text) is not None,
            "E": i is not None and any(j is not None and j < i and (other or "") == text for j, other, _ in docs),
        }
        found.append((source or "", {name for name, fails in failed.items() if fails}, i))
    return found


def test_every_order_equals_running_it(spark):
    draw = random.Random(5)
    words = ["".join(draw.choices("abcdefé日", k=4)) for _ in range(800)]
    texts = []
    for _ in range(70):
        text = " ".join(draw.choices(words[: draw.choice([40, 800])], k=draw.choice([150, 199, 200, 260])))
        texts.append(draw.choice(["", "", "| ", "TITLE IN CAPITALS OF A PAGE "]) + text)
    texts += texts[:20] + [None, "", " \n", "# X", "A" * 300_000]
    docs = [(k, text, draw.choice(["one", "two", None, ""])) for k, text in enumerate(texts)] + [(None, texts[0], "one"), (3, texts[3], "two")]
    labels = [(k, int(k % 3 == 0), int(k % 5 == 0)) for k in range(0, 90, 2)] + [(0, 0, 1), (None, 1, 1), (4, None, None)]
    good, toxic = ({row[0] for row in labels if row[0] is not None and row[n] == 1} for n in (1, 2))

    want, shapley, by_part = {}, Counter(), defaultdict(list)
    for part, failed, i in failures(docs):
        by_part[part].append((failed, i))
    for part, rows in by_part.items():
        for order in map("".join, itertools.permutations("ABCDE")):
            left = rows
            for step, name in enumerate(order, 1):
                removed = [row for row in left if name in row[0]]
                left = [row for row in left if name not in row[0]]
                shapley[part, name] += len(removed)
                want[part, order, step] = (
                    len(left), len(removed), sum(name in row[0] for row in rows) - len(removed), sum(row[0] == {name} for row in rows),
                    sum(row[1] in good for row in removed), sum(row[1] in toxic for row in removed),
                )
    frame = spark.createDataFrame([(*row, "clash") for row in docs], "doc_id long, text string, source string, mask string")
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    got = filter_audit.audit_filters(frame, marks).collect()
    assert len(got) == len(want)
    for row in got:
        key = row.part, row.filter_order, row.step
        assert tuple(row)[3:9] == want[key] and row.shapley == shapley[row.part, row.filter_order[row.step - 1]], key
    assert filter_audit.audit_filters(frame.limit(0), marks).isEmpty()


def test_swaps_lead_through_all_orders():
    for n in range(6):
        order, seen = list(range(n)), {tuple(range(n))}
        for k in filter_audit.level_swaps(n):
            order[k], order[k + 1] = order[k + 1], order[k]
            seen.add(tuple(order))
        assert len(seen) == math.factorial(n) == len(filter_audit.level_swaps(n)) + 1
