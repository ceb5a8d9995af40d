"""Conversation repair against trying every sequence of edits. All turns are made up."""

import hashlib
import itertools
import random
import re
from collections import Counter

import pytest

from editpulse.llm import chat_repair

SCHEMA = "conv_id long, turn long, role string, text string, note string"
ROLES = ["system", "user", "assistant", "tool", ""]
TEXTS = ["Yes.", "No?", "cut off", " \n", "", "Ends! \t"]


def try_all(rows):
    """(cost, letters, repaired rows) of the best of all edits with at most two insertions per gap."""
    choices, seen = [], set()
    for role, text in rows:
        letters = text.strip(" \t\n\v\f\r")
        options = [(2, "D", [])]
        if letters and (role, text) not in seen:
            extra = 0 if letters[-1] in ".!?" else 5
            options += [(extra, "K", [(role, text)]), (1 + extra, "R", [("user", text)]), (1 + extra, "R", [("assistant", text)])]
        seen.add((role, text))
        choices.append(options)
    gap = [(5 * n, "I" * n, [(role, "") for role in roles]) for n in range(3) for roles in itertools.product(["user", "assistant"], repeat=n)]
    gaps = itertools.chain.from_iterable([gap, options] for options in choices)
    found = []
    for edits in itertools.product(*gaps, gap):
        turns = [turn for _, _, made in edits for turn in made]
        if re.fullmatch("(s?(ua)+)?", "".join(role[:1] or "-" for role, _ in turns)):
            found.append((sum(e[0] for e in edits), "".join(e[1] for e in edits), turns))
    return min(found, key=lambda f: f[:2])


def test_cheapest_edits_equal_trying_all():
    draw = random.Random(3)
    for _ in range(150):
        rows = [(draw.choice(ROLES), draw.choice(TEXTS)) for _ in range(draw.randint(0, 3))]
        got = chat_repair.repair_chat([None] * len(rows), rows)
        cost, letters, turns = try_all(rows)
        assert (got["cost"], got["audit"]) == (cost, letters), rows
        assert [(turn["role"], turn["text"]) for turn in got["repaired"]] == turns


@pytest.mark.parametrize(
    "roles, cost, audit",
    [("ua", 0, "KK"), ("sua", 0, "KKK"), ("uua", 2, "DKK"), ("u", 2, "D"), ("uaau", 2, "KKRR"), ("ususua", 2, "KRKRKK")],
)
def test_known_repairs(roles, cost, audit):
    names = {"s": "system", "u": "user", "a": "assistant"}
    got = chat_repair.repair_chat(list(range(len(roles))), [(names[r], f"Text {k}.") for k, r in enumerate(roles)])
    assert (got["cost"], got["audit"]) == (cost, audit)


def test_a_very_long_conversation():
    rows = [(("user", "assistant")[k % 2], f"Text {k}.") for k in range(20_001)]
    got = chat_repair.repair_chat([2 * k for k in range(len(rows))], rows)
    assert (got["cost"], len(got["repaired"]), got["gaps"]) == (2, 20_000, 20_000)


def test_repair_of_a_table(spark):
    rows = [
        (1, 0, "user", "Hi.", "x"), (1, 3, "assistant", "Hello.", "x"), (1, 3, "assistant", "Hello.", "x"), (1, None, None, None, None),
        (2, None, "user", "Only.", "x"), (None, 0, "user", "Q?", "x"), (None, 1, "assistant", "A.", "x"),
    ]
    turns = spark.createDataFrame(rows, SCHEMA)
    ids = spark.createDataFrame([(1,), (1,), (2,), (3,), (None,)], "conv_id long")
    got = {r.conv_id: r for r in chat_repair.repair_digests(turns, ids).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert {k: tuple(r)[1:8] for k, r in got.items()} == {
        1: (2, 1, 1, 0, 2, 4, "DKKD"), 2: (0, 0, 0, 0, 0, 2, "D"), 3: (0, 0, 0, 0, 0, 0, ""), None: (0, 0, 0, 0, 0, 0, "KK"),
    }
    assert got[1].repaired_sha256 == digest("user:Hi.\nassistant:Hello.") and got[2].repaired_sha256 == got[3].repaired_sha256 == digest("")
    assert Counter(r.conv_id for r in chat_repair.repair_chats(turns).collect()) == {1: 1, 2: 1, None: 1}
    assert chat_repair.repair_chats(turns.limit(0)).isEmpty()
