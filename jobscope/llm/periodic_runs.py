"""Find stretches of a text that repeat the same few words over and over.

A run is a stretch of words with a smallest period: words that far apart are
equal, and no neighbouring word continues it. Runs of at least three periods
are found with a dictionary of basic factors. It names all windows of 1, 2, 4,
8... words, so that equal windows have the same name; the name of a window
follows from those of its halves. In a run of period q, every window of
w >= q words comes again after q words and not sooner. So each length w looks at
the distance to the next window of the same name, and takes the periods above w/2
and up to w. Windows at consecutive positions with the same distance make up one
run, from the first word of the first window to the last word of the last one's
next occurrence.

Only windows that occur twice in their text have halves that do, so the work
shrinks quickly in text that is not repetitive.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobscope.llm.words import Words, slices, split_words
from jobscope.session import ship_package


def _names(keys: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of windows with ``keys`` at positions ``at``, those that occur twice or more: position, name, next position."""
    order = np.argsort(keys, kind="stable")
    keys, at = keys[order], at[order]
    again = keys[1:] == keys[:-1]
    following = np.where(np.append(again, False), np.append(at[1:], 0), -1)
    repeated = np.append(again, False) | np.insert(again, 0, False)
    names = np.cumsum(np.insert(~again, 0, False))[repeated]
    at, following = at[repeated], following[repeated]
    back = np.argsort(at)
    return at[back], names[back], following[back]


def runs_of(words: Words, exponent: int, shortest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start (within all of ``words``), length and period of every run, by start and period."""
    if exponent < 3:
        raise ValueError("runs of fewer than three periods are not found")
    found = [np.zeros((0, 3), dtype=np.int64)]
    n = len(words.hashes)
    if n:
        owner, ends = words.owner(), np.repeat(words.offsets[1:], words.counts)
        _, name = np.unique(words.hashes, return_inverse=True)
        at, names, following = _names(owner * n + name, np.arange(n))
        width, longest = 1, int(words.counts.max())
        while len(at) and exponent * (width // 2 + 1) <= longest:
            apart = following - at
            near = (apart > width // 2) & (apart <= width)
            place, period = at[near], apart[near]
            new = np.ones(len(place), dtype=bool)
            new[1:] = (np.diff(place) != 1) | (np.diff(period) != 0)
            first = np.flatnonzero(new)
            last = np.append(first[1:], len(place))[:len(first)] - 1
            length = place[last] - place[first] + width + period[first]
            found.append(np.stack([place[first], length, period[first]], axis=1))
            # Windows of twice the length, from two that follow one another in the same text.
            other = np.searchsorted(at, at + width)
            other[other == len(at)] = 0
            pair = (at[other] == at + width) & (at + 2 * width <= ends[at])
            at, names, following = _names(names[pair] * (n + 1) + names[other[pair]], at[pair]) \
                if pair.any() else (at[:0], names[:0], following[:0])
            width *= 2
    runs = np.concatenate(found)
    runs = runs[runs[:, 1] >= np.maximum(shortest, exponent * runs[:, 2])]
    return tuple(runs[np.lexsort((runs[:, 2], runs[:, 0]))].T)


def find_runs(docs: DataFrame, keep: list[str], exponent: int = 4, shortest: int = 6) -> DataFrame:
    """Per document, next to its columns ``keep``: its runs, and its text with each run cut to one period.

    ``runs``: start (word number from 0), length and period of each run of at
    least ``exponent`` periods (3 or more) and ``shortest`` words, by start and
    period. ``collapsed``: the words, joined by one space, without those that
    come in any run after its first period. Words are runs of anything but ASCII
    white space. Null and empty texts have no runs and an empty ``collapsed``.
    """
    ship_package(docs.sparkSession)
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "_text"):
            words = split_words(batch.column("_text"), lower=False)
            start, length, period = runs_of(words, exponent, shortest)
            edges = np.zeros(len(words.hashes) + 1, dtype=np.int64)
            np.add.at(edges, start + period, 1)
            np.add.at(edges, start + length, -1)
            kept = np.cumsum(edges[:-1]) == 0
            texts = []
            for i, text in enumerate(batch.column("_text")):
                own = (text.as_py() or "").encode().split()
                stay = kept[words.offsets[i]:words.offsets[i + 1]]
                texts.append(b" ".join(own if stay.all() else [own[k] for k in np.flatnonzero(stay)]).decode())
            cuts = np.searchsorted(start, words.offsets)
            own_start = start - np.repeat(words.offsets[:-1], np.diff(cuts))
            listed = pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.StructArray.from_arrays(
                [pa.array(x) for x in (own_start, length, period)], fields=list(run)))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in keep), listed, pa.array(texts, pa.string())], [*keep, "runs", "collapsed"])

    kinds = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in keep)
    return docs.select(*keep, F.col("text").alias("_text")).mapInArrow(
        task, f"{kinds}, runs array<struct<start:long, length:long, period:long>>, collapsed string")


def run_report(docs: DataFrame) -> DataFrame:
    """Per document: the number of its runs, the longest one, and digests of all runs and of the collapsed text.

    Of equally long runs the first counts, then the one with the smaller
    period; without runs ``start``, ``length``, ``period`` and
    ``exponent_milli`` (thousandths of periods, rounded down) are null.
    """
    longest = F.get(F.array_sort(F.transform("runs", lambda r: F.struct(
        (-r["length"]).alias("by"), r["start"].alias("start"), r["period"].alias("period"), r["length"].alias("length")))),
        F.lit(0))
    lines = F.array_join(F.transform("runs", lambda r: F.concat(
        F.concat_ws(",", r["start"].cast("string"), r["length"].cast("string"), r["period"].cast("string")), F.lit("\n"))), "")
    return find_runs(docs, ["doc_id"]).withColumn("_top", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), *[F.col(f"_top.{c}") for c in ("start", "length", "period")],
        F.expr("_top.length * 1000 DIV _top.period").alias("exponent_milli"),
        F.sha2(lines.cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
