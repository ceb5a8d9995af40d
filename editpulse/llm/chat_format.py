"""Chat formatting: conversations as training text with a loss mask.

A template names the control strings around a turn, the roles whose text is
learnt, and which role may follow which. Control strings inside a text are
escaped, so the formatted text can be split into its turns again, exactly.
"""

import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"


class Template(NamedTuple):
    """Every turn becomes start + role + newline + text + end.

    start and end begin with "<|"; texts are escaped so that they never hold it.
    """

    start: str = START
    end: str = END
    learnt_roles: tuple[str, ...] = ("assistant",)
    #: From the state (the role before, or "start") to the roles that may follow.
    turns: tuple[tuple[str, str], ...] = (
        ("start", "system"),
        ("start", "user"),
        ("system", "user"),
        ("user", "assistant"),
        ("assistant", "user"),
    )
    final: tuple[str, ...] = ("assistant",)


CHAT = Template()


def escape(text: Column) -> Column:
    """Puts a backslash between "<" and "|", also where backslashes stand there already."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def _is_valid(roles: Column, template: Template) -> Column:
    """Walks the roles through the template's states; an unlisted step leads to none."""
    steps = [f"{state}\n{role}" for state, role in template.turns]
    last = F.aggregate(
        roles,
        F.lit("start"),
        lambda state, role: F.when(F.concat(state, F.lit("\n"), role).isin(steps), role).otherwise(F.lit("invalid")),
    )
    return last.isin(list(template.final))


def format_chats(turns: DataFrame, template: Template = CHAT) -> DataFrame:
    """One row per conv_id: segments (text, loss), and whether the roles take turns as stated.

    Rows are put in order of turn; rows that share a turn number follow each
    other by role and text. Null roles and texts count as empty. Conversations
    with odd role orders are formatted too and marked valid = false. A
    conversation is one output text, so its turns meet in one row.
    """
    row = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    chats = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(row)).alias("turns"))

    def segments(turn: Column) -> Column:
        part = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
        return F.array(
            part(F.concat(F.lit(template.start), escape(turn["role"]), F.lit("\n")), F.lit(False)),
            part(escape(turn["text"]), turn["role"].isin(list(template.learnt_roles))),
            part(F.lit(template.end), F.lit(False)),
        )

    return chats.select(
        "conv_id",
        F.flatten(F.transform("turns", segments)).alias("segments"),
        _is_valid(F.transform("turns", lambda t: t["role"]), template).alias("valid"),
    )


def formatted_text(segments: Column) -> Column:
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def learnt_text(segments: Column) -> Column:
    """All text under the loss mask, as it was before escaping."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")


def parse_chat(text: Column, template: Template = CHAT) -> Column:
    """The turns (role, text) that a formatted text holds."""
    pieces = F.filter(F.split(text, re.escape(template.start)), lambda piece: piece != "")

    def turn(piece: Column) -> Column:
        role = F.substring_index(piece, "\n", 1)
        after = F.length(role) + 2
        body = F.substr(piece, after, F.length(piece) - after + 1 - len(template.end))
        return F.struct(unescape(role).alias("role"), unescape(body).alias("text"))

    return F.transform(pieces, turn)


def chat_digests(turns: DataFrame, template: Template = CHAT) -> DataFrame:
    """What the formatted chats hold, read back from them: turns, learnt text and lengths."""
    chats = format_chats(turns, template).select(
        "conv_id", "valid", learnt_text(F.col("segments")).alias("learnt"), formatted_text(F.col("segments")).alias("chat")
    )
    read = chats.select("*", parse_chat(F.col("chat"), template).alias("turns"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learnt").cast("long").alias("loss_chars"),
        F.sha2("learnt", 256).alias("loss_sha256"),
        F.length("chat").cast("long").alias("formatted_chars"),
        "valid",
    )
