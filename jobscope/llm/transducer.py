"""Sorted terms as minimal acyclic transducers that give each term its place in the order.

A transducer reads a term byte by byte. Terms share their beginnings and their
endings, so it is far smaller than the list. Each arc carries how many terms come
before those behind it; added up along a term's path, they give its ordinal. The
other way round, an ordinal leads to its term. The arcs of a transducer are one
sorted array in the shared folder, which workers map into memory.

A large vocabulary is cut into ranges, each built by one task.
"""

from __future__ import annotations

import os
import uuid
from bisect import bisect_right
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobscope.llm.arrays import array_folder
from jobscope.session import ship_package

#: Terms of one range.
RANGE_TERMS = 50_000
#: ``arc``: state and byte; ``target``: the next state, doubled, plus one if a term may end there.
ARC = np.dtype([("arc", "i8"), ("target", "i8"), ("before", "i8")])


def build(terms: Iterable[bytes]) -> np.ndarray:
    """The arcs of the minimal transducer of distinct, non-empty terms in ascending order.

    States are numbered once nothing more can be added to them; a state that has the same
    arcs as an earlier one is that one. The first state has the highest number.
    """
    numbers: dict[tuple, int] = {}
    terms_behind: list[int] = []
    arcs: list[tuple[int, int, int]] = []

    def close(final: bool, out: list[tuple[int, int]]) -> int:
        """``out`` holds the byte and doubled target of each arc."""
        state = (final, *out)
        if state not in numbers:
            number = numbers[state] = len(numbers)
            before = int(final)
            for byte, target in out:
                arcs.append((number << 8 | byte, target, before))
                before += terms_behind[target >> 1]
            terms_behind.append(before)
        return numbers[state] << 1 | final

    path: list[tuple[bool, list]] = [(False, [])]
    last = b""

    def close_from(depth: int) -> None:
        while len(path) > depth + 1:
            target = close(*path.pop())
            path[-1][1].append((last[len(path) - 1], target))

    for term in terms:
        same = len(os.path.commonprefix([last, term]))
        close_from(same)
        path.extend((False, []) for _ in term[same:])
        path[-1] = (True, path[-1][1])
        last = term
    close_from(0)
    close(*path[0])
    return np.array(arcs, dtype=ARC)


def find(arcs: np.ndarray, terms: list[bytes]) -> np.ndarray:
    """The ordinal of each term, or -1."""
    sizes = np.array([len(t) for t in terms], dtype=np.int64)
    starts = np.cumsum(sizes) - sizes
    data = np.frombuffer(b"".join(terms), dtype=np.uint8)
    found = np.full(len(terms), -1, dtype=np.int64)
    open_ = np.flatnonzero(sizes)
    state = np.full(len(open_), arcs["arc"][-1] >> 8 if len(arcs) else 0, dtype=np.int64)
    ordinal = np.zeros(len(open_), dtype=np.int64)
    by_arc = np.ascontiguousarray(arcs["arc"])
    step = 0
    while len(open_) and len(arcs):
        arc = state << 8 | data[starts[open_] + step]
        row = np.minimum(np.searchsorted(by_arc, arc), len(arcs) - 1)
        there = by_arc[row] == arc
        open_, row = open_[there], row[there]
        target = arcs["target"][row]
        state, ordinal = target >> 1, ordinal[there] + arcs["before"][row]
        step += 1
        whole = sizes[open_] == step
        ends = whole & (target & 1 == 1)
        found[open_[ends]] = ordinal[ends]
        open_, state, ordinal = open_[~whole], state[~whole], ordinal[~whole]
    return found


def spell(arcs: np.ndarray, ordinal: int) -> bytes:
    """The term with this ordinal."""
    term, by_arc = bytearray(), arcs["arc"]
    state = int(by_arc[-1]) >> 8
    while True:
        a, b = np.searchsorted(by_arc, [state << 8, (state + 1) << 8])
        row = a + int(np.searchsorted(arcs["before"][a:b], ordinal, side="right")) - 1
        if row < a:
            return bytes(term)
        term.append(int(by_arc[row]) & 255)
        ordinal -= int(arcs["before"][row])
        state = int(arcs["target"][row]) >> 1


class Vocabulary:
    """The transducers of consecutive ranges of terms; ordinals run through all of them."""

    def __init__(self, ranges: list[tuple[bytes, int, str]]):
        """``ranges``: first term, number of terms and file of each, in any order."""
        ranges = sorted(ranges)
        self.firsts, self.files = [r[0] for r in ranges], [r[2] for r in ranges]
        self.before = np.cumsum([0] + [r[1] for r in ranges])
        self._open: dict[int, np.ndarray] = {}

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_open": {}}

    def _arcs(self, k: int) -> np.ndarray:
        if k not in self._open:
            self._open[k] = np.load(self.files[k], mmap_mode="r")
        return self._open[k]

    def find(self, terms: list[bytes]) -> np.ndarray:
        """The ordinal of each term, or -1."""
        found = np.full(len(terms), -1, dtype=np.int64)
        of = np.array([bisect_right(self.firsts, t) - 1 for t in terms], dtype=np.int64)
        for k in np.unique(of[of >= 0]):
            at = np.flatnonzero(of == k)
            own = find(self._arcs(int(k)), [terms[i] for i in at])
            found[at] = np.where(own < 0, -1, own + self.before[k])
        return found

    def spell(self, ordinal: int) -> bytes:
        k = int(np.searchsorted(self.before, ordinal, side="right")) - 1
        return spell(self._arcs(k), ordinal - int(self.before[k]))


def vocabulary(terms: DataFrame, n: int) -> Vocabulary:
    """Build the transducers of ``n`` distinct, non-empty strings ``term``.

    What reaches the driver is one row for each :data:`RANGE_TERMS` terms.
    """
    spark = terms.sparkSession
    ship_package(spark)
    folder = array_folder(spark, "vocabulary")

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = [t.encode() for batch in batches for t in batch.column("term").to_pylist()]
        if own:
            # Another attempt at this task writes a file of its own; only one of them is reported.
            file = os.path.join(folder, f"{uuid.uuid4().hex}.npy")
            np.save(file, build(own))
            yield pa.RecordBatch.from_pydict({"first": [own[0]], "n": [len(own)], "file": [file]})

    ranges = (terms.select("term").repartitionByRange(n // RANGE_TERMS + 1, F.col("term"))
              .sortWithinPartitions("term").mapInArrow(task, "first binary, n long, file string").collect())
    return Vocabulary([(bytes(r["first"]), r["n"], r["file"]) for r in ranges])
