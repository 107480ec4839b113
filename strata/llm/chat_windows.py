"""Format conversations as training windows of bounded length.

A conversation is read in turn order, in a stream. Running sums of its turns' tokens
choose the windows: each starts with the system turn, if there is one, and a limited
number of turns that the window before has too, and then takes as many new turns as
fit. Every assistant text is a target in the one window where it is new.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.vocabulary import load

_WINDOW = "conv_id long, window long, text string, n_repeated long, loss_starts array<long>, loss_ends array<long>"
_READ = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
_ARROW = pa.schema({"conv_id": pa.int64(), "window": pa.int64(), "text": pa.string(), "n_repeated": pa.int64(), "loss_starts": pa.list_(pa.int64()), "loss_ends": pa.list_(pa.int64())})
_KINDS = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
_TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.DOTALL)


def escape(text: str) -> str:
    """Put a backslash into every ``<|``, so that a text holds no control string; one that
    looks escaped already gets one more."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def _escape_role(role: str) -> str:
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def _unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


class Turn(NamedTuple):
    role: str
    text: str
    tokens: int


def _parts(role: str, text: str) -> tuple[str, str, str]:
    """A turn as it stands in a window: its head, its escaped text and its end."""
    return f"<|im_start|>{_escape_role(role)}\n", escape(text), "<|im_end|>\n"


def _render(turns: list[Turn], new_from: int) -> tuple[str, list[int], list[int]]:
    """A window's text, and where the targets among its new turns start and end."""
    parts, starts, ends, at = [], [], [], 0
    for i, turn in enumerate(turns):
        head, body, end = _parts(turn.role, turn.text)
        if turn.role == "assistant" and i >= new_from:
            starts.append(at + len(head))
            ends.append(at + len(head) + len(body))
        parts += [head, body, end]
        at += len(head) + len(body) + len(end)
    return "".join(parts), starts, ends


def windows(turns: Iterator[Turn], budget: int, history: int) -> Iterator[tuple[str, int, list[int], list[int]]]:
    """Cut one conversation's turns into windows of at most ``budget`` tokens, of which at
    most ``history`` are of repeated turns. Only a turn that doesn't fit beside the system
    turn makes a longer window. Yields text, number of repeated turns, and starts and ends of the targets."""
    system: list[Turn] = []
    held: list[Turn] = []  # the turns since some point, the new ones last
    sums = [0]  # sums[i]: tokens of held[:i]
    new = dropped = 0

    def window() -> tuple[str, int, list[int], list[int]]:
        room = min(history, budget - sum(t.tokens for t in system) - (sums[-1] - sums[new]))
        first = bisect_left(sums, sums[new] - max(room, 0), 0, new)
        before = system if dropped + first else []
        repeated = len(before) + new - first
        text, starts, ends = _render([*before, *held[first:]], repeated)
        return text, repeated, starts, ends

    for turn in turns:
        fixed = sum(t.tokens for t in system) if dropped + new else 0
        if len(held) > new and fixed + sums[-1] - sums[new] + turn.tokens > budget:
            yield window()
            keep = bisect_left(sums, sums[-1] - history)
            held, sums, dropped = held[keep:], [s - sums[keep] for s in sums[keep:]], dropped + keep
            new = len(held)
        if not held and not dropped and turn.role == "system":
            system = [turn]
        held.append(turn)
        sums.append(sums[-1] + turn.tokens)
    if len(held) > new:
        yield window()


def format_conversations(turns: DataFrame, tokenizer: str, *, budget: int = 2048, history: int = 512) -> DataFrame:
    """Format conversations as windows of at most ``budget`` tokens, template included.

    ``turns`` has conv_id, turn, role and text; other columns are ignored, null roles and
    texts are empty, and rows that share a turn number follow each other by role and text.
    Returns conv_id, window (from 0), text, n_repeated (turns at its start that were in an
    earlier window), loss_starts and loss_ends (the targets, in characters of the text).
    A conversation is streamed through one task, however long it is."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = load(tokenizer)

        def rows() -> Iterator[tuple[int, Turn]]:
            for batch in batches:
                roles, texts = batch["role"].to_pylist(), batch["text"].to_pylist()
                rendered = words.encode(["".join(_parts(role, text)) for role, text in zip(roles, texts)])
                for conv, role, text, ids in zip(batch["conv_id"].to_pylist(), roles, texts, rendered):
                    yield conv, Turn(role, text, len(ids) // 4)

        for conv, own in groupby(rows(), key=lambda row: row[0]):
            for number, (text, repeated, starts, ends) in enumerate(windows((turn for _, turn in own), budget, history)):
                yield pa.RecordBatch.from_pylist([{"conv_id": conv, "window": number, "text": text, "n_repeated": repeated, "loss_starts": starts, "loss_ends": ends}], _ARROW)

    rows = turns.select(F.col("conv_id").cast("long"), "turn", *(F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")))
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").mapInArrow(cut, _WINDOW)


def read_conversations(formatted: DataFrame) -> DataFrame:
    """Read the turns and targets back from the windows, and describe each conversation:
    n_turns, turns_sha256 (of role, newline, text, newline per turn), loss_chars and
    loss_sha256 (of all targets in order, unescaped) and formatted_chars."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for conv, own in groupby((row for batch in batches for row in batch.to_pylist()), key=lambda row: row["conv_id"]):
            turns, loss, n_turns, loss_chars, chars = hashlib.sha256(), hashlib.sha256(), 0, 0, 0
            for row in own:
                chars += len(row["text"])
                for role, text in _TURN.findall(row["text"])[row["n_repeated"] :]:
                    turns.update(f"{_unescape_role(role)}\n{unescape(text)}\n".encode())
                    n_turns += 1
                for start, end in zip(row["loss_starts"], row["loss_ends"]):
                    target = unescape(row["text"][start:end])
                    loss.update(target.encode())
                    loss_chars += len(target)
            values = [conv, n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), chars]
            yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, _KINDS)], [c.split()[0] for c in _READ.split(", ")])

    return formatted.repartition("conv_id").sortWithinPartitions("conv_id", "window").mapInArrow(read, _READ)
