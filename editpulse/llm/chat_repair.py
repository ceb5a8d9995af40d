"""Repair of conversations whose turns are missing, repeated, cut off or in the wrong order.

A repaired conversation is an optional system turn and then user and assistant
turns in alternation, ending with the assistant. Each edit of a row has a cost,
and the cheapest edits are found as a lightest derivation: an agenda holds
partial repairs of the conversation's end, always extends the lightest one, and
stops once the whole conversation is derived.
"""

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

REROLE, DELETE, INSERT, KEEP_TRUNCATED = 1, 2, 5, 5
WHITE_SPACE = " \t\n\v\f\r"
SENTENCE_END = ".!?"

#: What may follow: from a state to the roles that may stand next, and the state after each.
TURNS = {
    "start": {"s": "system", "u": "user"},
    "system": {"u": "user"},
    "user": {"a": "assistant"},
    "assistant": {"u": "user"},
}
FINAL = ("start", "assistant")
#: Roles that an edit can give, by their initials.
ROLES = {"u": "user", "a": "assistant"}
#: The same steps backwards: from a state to the states before it and the role in between.
BEFORE = {state: [(old, role) for old, next_ in TURNS.items() for role, new in next_.items() if new == state] for state in TURNS}

REPAIR_SCHEMA = (
    "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
    "audit string, repaired array<struct<role: string, text: string>>"
)


class Edits(NamedTuple):
    """Edits from some row to the end: the first one, the role it leads to, and the others."""

    letter: str
    role: str | None
    rest: "Edits | None"


def comes_first(a: Edits | None, b: Edits | None) -> bool:
    """Whether the letters of a come before those of b in ASCII order. Shared ends are not compared."""
    while a is not b and a and b:
        if a.letter != b.letter:
            return a.letter < b.letter
        a, b = a.rest, b.rest
    return a is None and b is not None


def row_edits(initial: str, fault: str | None) -> list[tuple[str, str | None, int]]:
    """(letter, role initial it gives or None, cost) for each edit that a row allows."""
    edits: list[tuple[str, str | None, int]] = [("D", None, DELETE)]
    if fault not in ("blank", "duplicate"):
        extra = KEEP_TRUNCATED if fault == "truncated" else 0
        edits += [("K", initial, extra), *(("R", role, REROLE + extra) for role in ROLES)]
    return edits


def lightest_repair(rows: list[tuple[str, str | None]]) -> tuple[int, Edits | None]:
    """The cheapest edits for rows of (role initial, fault); of equally cheap ones those with the least letters.

    An item (i, state) stands for a repair of the rows from i on that may follow
    the state. An edit of row i - 1 and an item (i, ...) derive an item (i - 1,
    ...); an insertion and an item derive another at the same row. Every
    deduction raises the pair (cost, rows covered), so the first time that an
    item leaves the agenda no better derivation of it can follow, and letters
    need comparing only between derivations of one item.
    """
    edits = [row_edits(*row) for row in rows]
    best: dict[tuple[int, str], tuple[int, Edits | None]] = {(len(rows), state): (0, None) for state in FINAL}
    agenda = [(0, 0, state) for state in FINAL]
    done = set()

    def derive(item: tuple[int, str], cost: int, edit: Edits) -> None:
        old = best.get(item)
        if old is None or cost < old[0] or cost == old[0] and comes_first(edit, old[1]):
            best[item] = cost, edit
            if old is None or cost < old[0]:
                heapq.heappush(agenda, (cost, len(rows) - item[0], item[1]))

    while agenda:
        cost, covered, state = heapq.heappop(agenda)
        row = len(rows) - covered
        if (row, state) in done:
            continue
        done.add((row, state))
        rest = best[row, state][1]
        if (row, state) == (0, "start"):
            return cost, rest
        for old, role in BEFORE[state]:
            if role in ROLES:
                derive((row, old), cost + INSERT, Edits("I", role, rest))
        for letter, role, price in edits[row - 1] if row else []:
            before = [state] if role is None else [old for old, wanted in BEFORE[state] if wanted == role]
            for old in before:
                derive((row - 1, old), cost + price, Edits(letter, role, rest))
    raise AssertionError("a conversation can always be deleted")


def find_faults(rows: list[tuple[str, str]]) -> list[str | None]:
    """The first fault of each (role, text): blank, duplicate of an earlier row, truncated, or none."""
    faults, seen = [], set()
    for role, text in rows:
        body = text.strip(WHITE_SPACE)
        fault = "blank" if not body else "duplicate" if (role, text) in seen else None if body[-1] in SENTENCE_END else "truncated"
        seen.add((role, text))
        faults.append(fault)
    return faults


def repair_chat(turns: list[int | None], rows: list[tuple[str, str]]) -> dict:
    """What is wrong with one conversation, and its cheapest repair."""
    faults = find_faults(rows)
    initials = [role[:1] for role, _ in rows]
    cost, edit = lightest_repair(list(zip(initials, faults)))
    letters, repaired, place = [], [], 0
    while edit:
        letters.append(edit.letter)
        if edit.letter in "KR":
            role, text = rows[place]
            repaired.append({"role": role if edit.letter == "K" else ROLES[edit.role], "text": text})
        elif edit.letter == "I":
            repaired.append({"role": ROLES[edit.role], "text": ""})
        place += edit.letter != "I"
        edit = edit.rest
    known = {turn for turn in turns if turn is not None}
    return {
        "gaps": max(known) - min(known) + 1 - len(known) if known else 0,
        **{fault: faults.count(fault) for fault in ("blank", "duplicate", "truncated")},
        "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
        "cost": cost,
        "audit": "".join(letters),
        "repaired": repaired,
    }


def repair_chats(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conv_id: its faults, the edits that mend it and the repaired turns.

    gaps: turn numbers missing between the first and the last. blank, duplicate,
    truncated: rows by their first fault. illegal: neighbours whose roles may not
    follow each other. audit: a letter per edit (Keep, Rerole, Delete, Insert).
    Rows are put in order of turn, null first; rows that share a number follow
    each other by role and text. Null roles and texts count as one space. Ids
    that stand in conversations only (their rows were lost) have no faults and
    nothing to repair. A conversation is one output row, so its turns meet in
    one row.
    """
    space = lambda name: F.coalesce(name, F.lit(" ")).alias(name)
    chats = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", space("role"), space("text")))).alias("turns"))
    if conversations is not None:
        ids = conversations.select(F.col("conv_id").alias("wanted")).distinct()
        chats = ids.join(chats, F.col("wanted").eqNullSafe(F.col("conv_id")), "left").select(F.col("wanted").alias("conv_id"), "turns")
    schema = chats.select("conv_id").schema
    for field in chats.sparkSession.createDataFrame([], REPAIR_SCHEMA).schema:
        schema = schema.add(field)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Few conversations at a time, as each becomes Python objects.
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                chats = [chat or [] for chat in part.column("turns").to_pylist()]
                found = [repair_chat([t["turn"] for t in chat], [(t["role"], t["text"]) for t in chat]) for chat in chats]
                repairs = pa.RecordBatch.from_pylist(found, columns)
                yield pa.RecordBatch.from_arrays([part.column("conv_id"), *repairs.columns], schema.names)

    columns = to_arrow_schema(schema).remove(0)
    return chats.mapInArrow(run, schema)


def repair_digests(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The repairs with a digest of the repaired turns (role:text, one per line) in place of the turns."""
    lines = F.transform("repaired", lambda turn: F.concat(turn["role"], F.lit(":"), turn["text"]))
    return repair_chats(turns, conversations).select(
        "*", F.sha2(F.array_join(lines, "\n"), 256).alias("repaired_sha256")
    ).drop("repaired")
