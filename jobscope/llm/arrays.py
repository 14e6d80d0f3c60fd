"""Sorted hash arrays: large lookup tables that workers map instead of loading.

A table of (64-bit key, values) is cut into shards by the leading bits of its
keys. One task writes one shard as NumPy files, sorted by key, into a folder
that all workers see; readers map the files, so the operating system pages in
only what lookups touch and all workers of a machine share those pages. The
memory of a worker thus does not depend on the size of the table.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobscope.session import run_folder, ship_package

#: Keys that one shard should hold: what a writing task sorts in memory.
SHARD_KEYS = 2_000_000


def shard_bits(keys: int) -> int:
    """Leading bits that cut ``keys`` evenly spread keys into shards of the usual size."""
    return max(0, (int(keys) // SHARD_KEYS).bit_length())


def shard_of(key: Column, bits: int) -> Column:
    return F.shiftrightunsigned(key, 64 - bits).cast("int") if bits else F.lit(0)


def array_folder(spark: SparkSession, name: str) -> str:
    """A new folder that the driver and all workers reach by the same path."""
    folder = run_folder(spark, name)
    if "://" in folder:
        raise ValueError(f"hash arrays need a mounted shared folder, not {folder}")
    os.makedirs(folder, exist_ok=True)
    return folder


class HashArrays:
    """Reader and writer of one table. Keys are unique."""

    def __init__(self, folder: str, bits: int, values: dict[str, str]):
        self.folder, self.bits, self.values = folder, bits, values
        self._open: dict[int, list[np.ndarray] | None] = {}

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_open": {}}

    def _path(self, shard: int, name: str) -> str:
        return os.path.join(self.folder, f"{shard:06d}.{name}.npy")

    def put(self, shard: int, keys: np.ndarray, *values: np.ndarray) -> None:
        """Write one shard. A repeated or rival attempt replaces it by the same content."""
        os.makedirs(self.folder, exist_ok=True)
        order = np.argsort(keys)
        columns = {"key": keys[order]} | {
            n: v[order].astype(t) for (n, t), v in zip(self.values.items(), values, strict=True)}
        for name, column in reversed(columns.items()):  # the keys last: they announce the shard
            part = self._path(shard, name) + f".{uuid.uuid4().hex}"
            with open(part, "wb") as f:
                np.save(f, column)
            os.replace(part, self._path(shard, name))

    def write(self, rows: DataFrame) -> int:
        """Write ``rows`` of (shard, key, values...); all rows of a shard are in one partition."""
        ship_package(rows.sparkSession)
        names = ["key", *self.values]

        def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            n = 0
            for shard, columns in by_shard(batches, names):
                self.put(shard, columns[0].view(np.uint64), *columns[1:])
                n += len(columns[0])
            yield pa.RecordBatch.from_pydict({"n": [n]})

        return rows.select("shard", *names).mapInArrow(task, "n long").agg(F.sum("n")).first()[0] or 0

    def _shard(self, shard: int) -> list[np.ndarray] | None:
        if shard not in self._open:
            there = os.path.exists(self._path(shard, "key"))
            self._open[shard] = [np.load(self._path(shard, n), mmap_mode="r")
                                 for n in ("key", *self.values)] if there else None
        return self._open[shard]

    def _find(self, keys: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each shard: its number, the places in ``keys`` that it has, and their rows in it."""
        order = np.argsort(keys)
        wanted = keys[order]
        edges = np.arange(1, 1 << self.bits, dtype=np.uint64) << np.uint64(64 - self.bits if self.bits else 0)
        cuts = np.concatenate([[0], np.searchsorted(wanted, edges), [len(keys)]])
        for shard in np.flatnonzero(np.diff(cuts)):
            if arrays := self._shard(int(shard)):
                a, b = cuts[shard], cuts[shard + 1]
                row = np.searchsorted(arrays[0], wanted[a:b])
                row[row == len(arrays[0])] = 0
                hit = arrays[0][row] == wanted[a:b]
                yield int(shard), order[a:b][hit], row[hit]

    def get(self, keys: np.ndarray, missing: int = 0) -> list[np.ndarray]:
        """The values of ``keys``, in their order; ``missing`` where a key is not in the table."""
        found = [np.full(len(keys), missing, dtype=t) for t in self.values.values()]
        for shard, place, row in self._find(keys):
            for out, column in zip(found, self._shard(shard)[1:]):
                out[place] = column[row]
        return found

    def number(self, keys: np.ndarray) -> np.ndarray:
        """A small number that stands for each key; zero where a key is not in the table."""
        found = np.zeros(len(keys), dtype=np.uint64)
        for shard, place, row in self._find(keys):
            found[place] = (shard << 24) + row + 1
        return found


def by_shard(batches: Iterator[pa.RecordBatch],
             names: list[str]) -> Iterator[tuple[int, list[np.ndarray]]]:
    """The columns ``names`` of each shard in a partition, as whole NumPy arrays."""
    parts: dict[int, list[list[np.ndarray]]] = {}
    for batch in batches:
        shard = batch.column("shard").to_numpy(zero_copy_only=False)
        columns = [batch.column(n).to_numpy(zero_copy_only=False) for n in names]
        for s in np.unique(shard):
            at = shard == s
            parts.setdefault(int(s), []).append([c[at] for c in columns])
    for s in sorted(parts):
        yield s, [np.concatenate(c) for c in zip(*parts.pop(s))]


def signed(keys: np.ndarray) -> np.ndarray:
    """Hashes as the signed 64-bit numbers that Spark's long columns hold."""
    return keys.view(np.int64)
