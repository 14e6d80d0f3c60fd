"""Rebuild conversations from their event logs and render them for training.

A log holds events in the order of ``seq``: a ``message`` opens a turn, a
``delta`` adds streamed text to it, an ``edit`` replaces its text, and a
``regenerate`` empties it for another answer. Deltas, edits and regenerations
name the turn by the ``seq`` of its message, or mean the latest where that is null.

The template marks each turn, and control characters in roles and texts are
escaped, so what a user writes can never look like a mark and every text can be
read back exactly.

Null roles and texts are empty. Repeated rows are events of their own. Events of
one ``seq`` are taken by event, role and text; null ``seq`` comes last.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobscope.session import ship_package

_TURN = re.compile(r"### ([^\\:]*(?:\\.[^\\:]*)*): ([^\\<]*(?:\\.[^\\<]*)*) </turn>\n", re.DOTALL)
#: Who wrote the texts that a model learns to write.
LEARNED = "assistant"


def escape(text: str, signs: str = "#<") -> str:
    return re.sub(f"[\\\\{signs}]", r"\\\g<0>", text)


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def fold(events: Iterable[tuple[int | None, str, int | None, str, str]]) -> list[tuple[str, str]]:
    """Final (role, text) of each turn from events (seq, event, target, role, text) in order."""
    turns: list[tuple[str, list[str]]] = []
    opened: dict[int | None, int] = {}
    for seq, event, target, role, text in events:
        if event == "message":
            opened[seq] = len(turns)
            turns.append((role, [text]))
        elif turns and (target is None or target in opened):
            parts = turns[-1 if target is None else opened[target]][1]
            if event != "delta":
                parts.clear()
            if event != "regenerate":
                parts.append(text)
    return [(role, "".join(parts)) for role, parts in turns]


def render(turns: list[tuple[str, str]]) -> tuple[str, list[dict[str, int]]]:
    """The formatted conversation, and where in it the texts to learn are."""
    parts, learned, at = [], [], 0
    for role, text in turns:
        head, body = f"### {escape(role, '#<:')}: ", escape(text)
        if role == LEARNED:
            learned.append({"start": at + len(head), "end": at + len(head) + len(body)})
        parts.append(f"{head}{body} </turn>\n")
        at += len(parts[-1])
    return "".join(parts), learned


def read_back(formatted: str) -> list[tuple[str, str]]:
    """The turns of a formatted conversation."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


_SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))


def format_log(events: DataFrame) -> DataFrame:
    """Per conversation of ``events`` (conv_id, seq, event, target, role, text): ``formatted`` and ``learned``.

    A conversation is folded as its events stream by in order; only its own
    turns are held at a time. ``learned`` lists the spans of the loss mask.
    """
    ship_package(events.sparkSession)
    columns = ["conv_id", "seq", "event", "target", "role", "text"]
    order = ["conv_id", F.col("seq").asc_nulls_last(), "event", "role", "text"]
    rows = events.select(F.col("conv_id").cast("long"), "seq", "event", "target", *[F.coalesce(F.col(c), F.lit("")).alias(c)
                                                                for c in ("role", "text")])

    def conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, list[tuple]]]:
        held: list[tuple] = []
        for batch in batches:
            for own, *event in zip(*(batch.column(c).to_pylist() for c in columns)):
                if held and held[0][0] != own:
                    yield held[0][0], [e for _, e in held]
                    held = []
                held.append((own, event))
        if held:
            yield held[0][0], [e for _, e in held]

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done, size = [], 0
        for own, log in conversations(batches):
            formatted, learned = render(fold(log))
            done.append((own, formatted, learned))
            size += len(formatted)
            if size > 1 << 22:
                yield as_batch(done)
                done, size = [], 0
        if done:
            yield as_batch(done)

    def as_batch(rows: list[tuple]) -> pa.RecordBatch:
        ids, texts, learned = zip(*rows)
        return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(texts, pa.string()),
                                           pa.array(learned, _SPANS)], ["conv_id", "formatted", "learned"])

    return (rows.repartition("conv_id").sortWithinPartitions(*order)
            .mapInArrow(task, "conv_id long, formatted string, learned array<struct<start: int, end: int>>"))


def format_conversations(turns: DataFrame) -> DataFrame:
    """Format a table of whole turns (conv_id, turn, role, text): each is one message of the log."""
    return format_log(turns.select("conv_id", F.col("turn").alias("seq"), F.lit("message").alias("event"),
                                   F.lit(None).cast("long").alias("target"), "role", "text"))


def training_report(formatted: DataFrame) -> DataFrame:
    """Per formatted conversation, read back from it: its turns and the text under the loss mask."""
    ship_package(formatted.sparkSession)
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def digest(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for own, text, learned in zip(*(c.to_pylist() for c in batch.columns)):
                turns = read_back(text)
                loss = "".join(unescape(text[s["start"]:s["end"]]) for s in learned)
                rows.append((own, len(turns), digest("".join(f"{r}\n{t}\n" for r, t in turns)),
                             len(loss), digest(loss), len(text)))
            if rows:
                kinds = (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    return formatted.select("conv_id", "formatted", "learned").mapInArrow(
        task, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
              "formatted_chars long")
