"""Formatting chats for training: a state machine over roles writes text segments with loss flags.

A declarative template says how the turns of each role open and close and whether their text is learnt.  Control
strings inside a text are escaped, so a formatted chat can be read back exactly.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Turn:
    """What stands before and after a turn's text, and whether the loss covers the text."""

    opens: str
    closes: str
    loss: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """Turns by role, the form of all other roles' turns, and which role may follow which (None: the start)."""

    turns: dict[str, Turn] = field(
        default_factory=lambda: {
            "system": Turn("[SYS] ", " [/SYS]"),
            "user": Turn("[INST] ", " [/INST]"),
            "assistant": Turn("[ANSWER] ", "</s>", loss=True),
        }
    )
    role_opens: str = "[ROLE] "
    role_closes: str = " [/ROLE] "
    other_closes: str = "</s>"
    follows: dict[str | None, tuple[str, ...]] = field(
        default_factory=lambda: {
            None: ("system", "user"),
            "system": ("user",),
            "user": ("assistant",),
            "assistant": ("user",),
        }
    )

    def controls(self) -> list[str]:
        """The control strings, without the spaces around them."""
        parts = [s for t in self.turns.values() for s in (t.opens, t.closes)]
        return sorted({p.strip() for p in (*parts, self.role_opens, self.role_closes, self.other_closes)})


class ChatWriter:
    """Writes and reads single turns by a template.

    Inside a text, a control string gets a backslash after its first character, and one that has backslashes there
    already gets one more, so taking one away restores the text.
    """

    def __init__(self, template: ChatTemplate):
        self.template = template
        controls = template.controls()
        if any(c[0] in other[1:] for c in controls for other in controls):
            raise ValueError("a control string may hold no other's first character after its own")
        rest = "|".join(rf"(?<={re.escape(c[0])})(\\*)(?={re.escape(c[1:])})" for c in controls)
        self.inside = re.compile(rest)
        self.escaped = re.compile(rest.replace(r"(\\*)", r"\\(\\*)"))
        self.roles = {t.opens: role for role, t in template.turns.items()}

    def escape(self, text: str) -> str:
        return self.inside.sub(lambda m: m[0] + "\\", text)

    def unescape(self, text: str) -> str:
        return self.escaped.sub(lambda m: m[0][1:], text)

    def segments(self, role: str, text: str) -> list[tuple[str, bool]]:
        """The turn as (text, loss flag), neighbours with equal flags joined."""
        turn = self.template.turns.get(role)
        if turn is None:
            t = self.template
            return [(t.role_opens + self.escape(role) + t.role_closes + self.escape(text) + t.other_closes, False)]
        if turn.loss:
            return [(turn.opens, False), (self.escape(text), True), (turn.closes, False)]
        return [(turn.opens + self.escape(text) + turn.closes, False)]

    def read_turn(self, formatted: str) -> tuple[str, str]:
        """Role and text of one formatted turn."""
        for opens, role in self.roles.items():
            if formatted.startswith(opens):
                closes = self.template.turns[role].closes
                return role, self.unescape(formatted[len(opens) : len(formatted) - len(closes)])
        t = self.template
        role, _, text = formatted[len(t.role_opens) :].partition(t.role_closes)
        return self.unescape(role), self.unescape(text[: len(text) - len(t.other_closes)])

    def ends_turn(self, segment: str) -> bool:
        """Whether a segment outside the loss closes a turn; openings never do."""
        return segment not in self.roles


def format_chats(chats: DataFrame, template: ChatTemplate | None = None) -> DataFrame:
    """Text segments of every chat in ``chats`` (``conv_id``, ``turn``, ``role``, ``text``).

    Returns ``conv_id``, ``segment`` (from 0), ``text``, ``loss`` and ``in_order`` (whether the turn's role may follow
    the one before it).  A chat's formatted text is its segments joined.  Every turn is written, also one out of order
    or of an unknown role; a null role or text counts as empty.  Turns without a number come last, and those with the
    same number are ordered by role and text.  Chats stream through a task one turn at a time, however long they are.
    """
    writer = ChatWriter(template or ChatTemplate())
    empty = F.lit("")
    rows = chats.select("conv_id", "turn", F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text"))
    rows = rows.repartition("conv_id").sortWithinPartitions("conv_id", F.col("turn").asc_nulls_last(), "role", "text")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        chat, before, number = object(), None, 0
        for batch in batches:
            out = []
            for conv, role, text in zip(batch["conv_id"], batch["role"], batch["text"], strict=True):
                if conv != chat:
                    chat, before, number = conv, None, 0
                in_order = role in writer.template.follows.get(before, ())
                for part, loss in writer.segments(role, text):
                    out.append((conv, number, part, loss, in_order))
                    number += 1
                before = role
            yield pd.DataFrame(out, columns=["conv_id", "segment", "text", "loss", "in_order"])

    return rows.mapInPandas(write, "conv_id long, segment long, text string, loss boolean, in_order boolean")


def chat_digests(segments: DataFrame, template: ChatTemplate | None = None) -> DataFrame:
    """What a formatted chat holds, read back from its segments.

    Per ``conv_id``: ``n_turns``; ``turns_sha256`` over role, line break, text, line break of every turn;
    ``loss_chars`` and ``loss_sha256`` of the text under the loss, unescaped; ``formatted_chars``; ``in_order``.
    """
    writer = ChatWriter(template or ChatTemplate())
    rows = segments.repartition("conv_id").sortWithinPartitions("conv_id", "segment")
    columns = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars", "in_order"]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        chat, state = None, None

        def digest() -> tuple:
            turns, whole, learnt, mask, size, in_order = state
            return chat, turns, whole.hexdigest(), learnt, mask.hexdigest(), size, in_order

        for batch in batches:
            out = []
            for conv, text, loss, in_order in zip(batch["conv_id"], batch["text"], batch["loss"], batch["in_order"], strict=True):
                if state is None or conv != chat:
                    if state is not None:
                        out.append(digest())
                    chat, state, turn = conv, [0, hashlib.sha256(), 0, hashlib.sha256(), 0, True], ""
                turn += text
                state[4] += len(text)
                state[5] &= bool(in_order)
                if loss:
                    plain = writer.unescape(text)
                    state[2] += len(plain)
                    state[3].update(plain.encode("utf-8", "surrogatepass"))
                elif writer.ends_turn(text):
                    state[0] += 1
                    state[1].update("{}\n{}\n".format(*writer.read_turn(turn)).encode("utf-8", "surrogatepass"))
                    turn = ""
            yield pd.DataFrame(out, columns=columns)
        if state is not None:
            yield pd.DataFrame([digest()], columns=columns)

    return rows.mapInPandas(
        read,
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, in_order boolean",
    )
