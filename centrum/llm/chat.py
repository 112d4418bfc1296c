"""Conversations as marked-up training text, from a declarative template.

A template names the markers around turns and, for each role, which roles it may
follow and whether its text is trained on. Those rules are a finite-state machine
over roles: its state is the role of the last turn. Formatting emits text segments,
each with a loss flag, and never fails on a conversation that breaks the order: it
reports the first turn that does.

Control strings inside a role or text get a backslash after their first
character, so no text can open or close a turn. ``read_turns`` undoes this.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from centrum.llm.common import whole_text

START = ""


@dataclass(frozen=True)
class Role:
    """Rules of one role: the roles it may follow (``START``: none) and its loss flag."""

    follows: tuple[str, ...]
    loss: bool = False
    may_end: bool = False


@dataclass(frozen=True)
class Template:
    """Markers and role rules. A turn is ``turn role text_marker text end``.

    ``reserved`` lists further control strings of common chat formats that must
    not appear verbatim inside a text. A control string may contain none of the
    first characters of control strings beyond its own first character; this makes the
    escape reversible."""

    turn: str = "<|turn|>"
    text: str = "<|text|>"
    end: str = "<|end|>"
    reserved: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<SYS>", "</SYS>", "<|im_start|>", "<|im_end|>")
    roles: dict[str, Role] = field(default_factory=lambda: {
        "system": Role(follows=(START,)),
        "user": Role(follows=(START, "system", "assistant")),
        "assistant": Role(follows=("user",), loss=True, may_end=True),
    })

    def __post_init__(self):
        firsts = {c[0] for c in self.controls}
        if any(len(c) < 2 or c[1] == "\\" or firsts & set(c[1:]) for c in self.controls):
            raise ValueError("a control string repeats a first character or starts with an escape")

    @property
    def controls(self) -> tuple[str, ...]:
        return (self.turn, self.text, self.end, *self.reserved)

    def _site(self, slash: str) -> str:
        """Pattern of a control string with any number of backslashes inside."""
        first = "".join(sorted({re.escape(c[0]) for c in self.controls}))
        rest = "|".join(sorted({re.escape(c[1:]) for c in self.controls}))
        return rf"([{first}]){slash}(\\*)(?={rest})"

    def escape(self, text: Column) -> Column:
        return F.regexp_replace(text, self._site(""), r"$1\\$2")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, self._site(r"\\"), "$1$2")

    def may_follow(self, state: Column, role: Column) -> Column:
        """Whether the machine in ``state`` accepts a turn of ``role``."""
        moves = [(role == r) & state.isin(*rule.follows) for r, rule in self.roles.items()]
        return reduce(Column.__or__, moves)


def format_conversations(
    turns: DataFrame, template: Template = Template(), conv_id: str = "conv_id", turn: str = "turn",
    role: str = "role", text: str = "text",
) -> DataFrame:
    """One row per conversation: ``conv_id, segments, formatted, n_turns, bad_turn, complete``.

    ``segments`` is an array of (text, loss) whose texts joined are ``formatted``.
    ``bad_turn`` is the position, from 0, of the first turn out of order or of an
    unknown role, else null; ``complete`` tells that the last role may end a
    conversation. Turns are taken by number, a null number first; turns with equal
    numbers by role and text, repeated rows included. Null roles and texts are empty.
    A conversation is one training text and is gathered in one row, so it has to fit
    in memory; there is no other bound on its turns. No turns give no rows."""
    said = F.struct(F.col(turn).alias("n"), whole_text(role).alias("role"), whole_text(text).alias("text"))
    rows = turns.groupBy(F.col(conv_id).alias("conv_id")).agg(F.sort_array(F.collect_list(said)).alias("turns"))

    def step(state: Column, t: Column) -> Column:
        wrong = F.when(~template.may_follow(state["role"], t["role"]), state["n"])
        return F.struct(t["role"].alias("role"), (state["n"] + 1).alias("n"), F.coalesce(state["bad"], wrong).alias("bad"))

    def emit(t: Column) -> Column:
        segment = lambda s, loss: F.struct(s.alias("text"), loss.alias("loss"))
        head = F.concat(F.lit(template.turn), template.escape(t["role"]), F.lit(template.text))
        trained = t["role"].isin(*(r for r, rule in template.roles.items() if rule.loss))
        return F.array(segment(head, F.lit(False)), segment(template.escape(t["text"]), trained), segment(F.lit(template.end), F.lit(False)))

    begin = F.struct(F.lit(START).alias("role"), F.lit(0).alias("n"), F.lit(None).cast("int").alias("bad"))
    last = F.aggregate("turns", begin, step)
    return (
        rows.select("conv_id", F.flatten(F.transform("turns", emit)).alias("segments"), F.size("turns").cast("long").alias("n_turns"), last.alias("last"))
        .select(
            "conv_id", "segments", F.array_join(F.col("segments.text"), "").alias("formatted"), "n_turns",
            F.col("last.bad").alias("bad_turn"),
            F.col("last.role").isin(*(r for r, rule in template.roles.items() if rule.may_end)).alias("complete"),
        )
    )


def read_turns(formatted: Column, template: Template = Template()) -> Column:
    """The turns of a formatted conversation, as an array of (role, text)."""
    def turn(piece: Column) -> Column:
        parts = F.split(F.substring(piece, F.lit(1), F.length(piece) - len(template.end)), re.escape(template.text))
        return F.struct(template.unescape(parts[0]).alias("role"), template.unescape(parts[1]).alias("text"))

    pieces = F.split(formatted, re.escape(template.turn))
    return F.transform(F.slice(pieces, F.lit(2), F.size(pieces)), turn)


def read_trained_text(segments: Column, template: Template = Template()) -> Column:
    """All text under the loss mask, unescaped and joined without separators."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: template.unescape(s["text"])), "")


def round_trip(turns: DataFrame) -> DataFrame:
    """Format conversations and read them back: sizes and digests of what was read.

    ``turns_sha256`` covers role and text of each turn, both followed by a newline;
    ``loss_sha256`` and ``loss_chars`` cover the text that is trained on."""
    line = lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))
    read = format_conversations(turns).withColumns({"read": read_turns(F.col("formatted")), "trained": read_trained_text(F.col("segments"))})
    return read.select(
        "conv_id", F.size("read").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("read", line), ""), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"), "bad_turn", "complete",
    )
