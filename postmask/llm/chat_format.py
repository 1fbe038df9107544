"""Conversations as training text, checked by parsing it back.

A turn is written as ``<|im_start|>role``, a new line, its text, ``<|im_end|>``
and a new line.  Each rendered turn is read again by the same deterministic
parser that users of the text have, which refuses control strings inside a turn,
since a model would take them for the end of it.  Where the source doesn't come back,
because it holds such strings itself, it is escaped until it does.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
_TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.DOTALL)
_ESCAPED = re.compile(r"<\\(\\*[|n])")


def escape(text: str) -> str:
    """Add a backslash to each ``<|``, so that no control string is left."""
    return re.sub(r"<(\\*[|n])", r"<\\\1", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"<\1", text)


def _role(role: str) -> str:
    # A role ends at the new line, so one inside it is written as "<n".
    return escape(role).replace("\n", "<n")


def render(role: str, text: str) -> str:
    return f"{START}{role}\n{text}{END}\n"


def parse(formatted: str) -> list[tuple[str, str]]:
    """Role and text of every turn; raises ValueError where the text isn't well formed."""
    turns, at = [], 0
    while at < len(formatted):
        turn = _TURN.match(formatted, at)
        if not turn or any(mark in part for mark in (START, END) for part in turn.groups()):
            raise ValueError(f"no turn at character {at}")
        turns.append((unescape(turn[1].replace("<n", "\n")), unescape(turn[2])))
        at = turn.end()
    return turns


def format_turn(role: str, text: str) -> str:
    """The rendered turn, escaped only where parsing it back would differ."""
    formatted = render(role, text)
    for header, body in ((role, escape(text)), (_role(role), escape(text))):
        try:
            if parse(formatted) == [(role, text)]:
                break
        except ValueError:
            pass
        formatted = render(header, body)
    if parse(formatted) != [(role, text)]:
        raise ValueError(f"turn of role {role!r} does not survive the round trip")
    return formatted


def _format(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        roles, texts = (batch.column(i).fill_null("").to_pylist() for i in (2, 3))
        formatted = [format_turn(r, t) for r, t in zip(roles, texts, strict=True)]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(formatted, pa.string())],
                                         ["conv_id", "turn", "formatted"])


def format_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``turn`` and the ``formatted`` text of every turn.

    The text of a conversation is that of its turns in order.  It stays one row
    per turn, so that a conversation of any length fits.  ``turns`` has
    ``conv_id``, ``turn``, ``role`` and ``text``; null roles and texts count as
    empty, repeated rows are all kept, other columns are ignored.
    """
    turns = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.col("role").cast("string"),
                         F.col("text").cast("string"))
    return turns.mapInArrow(_format, "conv_id long, turn long, formatted string")


class _Digest:
    def __init__(self):
        self.turns, self.loss, self.n = hashlib.sha256(), hashlib.sha256(), 0
        self.loss_chars = self.formatted_chars = 0

    def add(self, formatted: str, trained: frozenset[str]) -> None:
        self.formatted_chars += len(formatted)
        for role, text in parse(formatted):
            self.n += 1
            self.turns.update(f"{role}\n{text}\n".encode())
            if role in trained:
                self.loss.update(text.encode())
                self.loss_chars += len(text)

    def row(self, conv: int | None) -> dict:
        return {"conv_id": conv, "n_turns": self.n, "turns_sha256": self.turns.hexdigest(), "loss_chars": self.loss_chars,
                "loss_sha256": self.loss.hexdigest(), "formatted_chars": self.formatted_chars}


def conversation_digests(formatted: DataFrame, trained_roles: tuple[str, ...] = ("assistant",)) -> DataFrame:
    """What a reader of the formatted text gets of each conversation.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (role, new line, text, new
    line of each turn), ``loss_chars`` and ``loss_sha256`` (all text that training
    learns to write: that of ``trained_roles``) and ``formatted_chars``.  Turns are
    read in order as a stream, so memory doesn't grow with a conversation.  Turns
    that share a number follow each other in the order of their text.
    """
    trained = frozenset(trained_roles)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, digest = None, None
        for batch in batches:
            done = []
            for conv, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if digest is None or conv != at:
                    if digest is not None:
                        done.append(digest.row(at))
                    at, digest = conv, _Digest()
                digest.add(text, trained)
            yield pa.RecordBatch.from_pylist(done, schema=schema)
        if digest is not None:
            yield pa.RecordBatch.from_pylist([digest.row(at)], schema=schema)

    schema = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                        ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])
    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "formatted")
    return ordered.select("conv_id", "formatted").mapInArrow(
        run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
