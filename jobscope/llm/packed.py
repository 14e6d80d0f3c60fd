"""Packed counts: sorted hash arrays that hold one key and its small counts in a few bytes.

A shard keeps 46 bits of each key: the first 14 choose a bucket, the other 32 are
stored in order within it. Counts take one byte each; the few that don't fit
stand in a list beside them. A key that was never stored is taken for another
one about once in thirty million lookups.
"""

from __future__ import annotations

import os
import uuid

import numpy as np

_BUCKET_BITS = 14
_FULL = 255


class PackedCounts:
    """Reader and writer of one table of (key, counts...), cut into shards by the leading bits of a place.

    The place says which task writes a key and is worked out anew for every lookup.
    """

    def __init__(self, folder: str, bits: int, columns: int = 1):
        self.folder, self.bits, self.columns = folder, bits, columns
        self._open: dict[int, dict[str, np.ndarray] | None] = {}

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_open": {}}

    def _path(self, shard: int, name: str) -> str:
        return os.path.join(self.folder, f"{shard:06d}.{name}.npy")

    def put(self, shard: int, keys: np.ndarray, *counts: np.ndarray) -> None:
        """Write one shard. A repeated or rival attempt replaces it by the same content."""
        os.makedirs(self.folder, exist_ok=True)
        order = np.argsort(keys)
        keys = keys[order]
        counts = np.stack([c[order] for c in counts]).astype(np.int64)
        edges = np.arange(1 << _BUCKET_BITS, dtype=np.uint64) << np.uint64(64 - _BUCKET_BITS)
        column, row = np.nonzero(counts >= _FULL)
        files = {"count": np.minimum(counts, _FULL).astype(np.uint8),
                 "large": np.stack([column * len(keys) + row, counts[column, row]]),
                 "start": np.append(np.searchsorted(keys, edges), len(keys)).astype(np.uint32),
                 "key": (keys >> np.uint64(32 - _BUCKET_BITS)).astype(np.uint32)}
        for name, values in files.items():  # the keys last: they announce the shard
            part = self._path(shard, name) + f".{uuid.uuid4().hex}"
            with open(part, "wb") as f:
                np.save(f, values)
            os.replace(part, self._path(shard, name))

    def _shard(self, shard: int) -> dict[str, np.ndarray] | None:
        if shard not in self._open:
            there = os.path.exists(self._path(shard, "key"))
            self._open[shard] = {n: np.asarray(np.load(self._path(shard, n), mmap_mode="r"))
                                 for n in ("key", "count", "large", "start")} if there else None
        return self._open[shard]

    def get(self, places: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """One row of counts per column, in the order of ``keys``; zero where a key is not in the table."""
        found = np.zeros((self.columns, len(keys)), dtype=np.int64)
        small = np.min_scalar_type((1 << self.bits) - 1)  # narrow numbers are sorted by radix
        shards = (places >> np.uint64(64 - self.bits) if self.bits else places * np.uint64(0)).astype(small)
        order = np.argsort(shards, kind="stable")
        cuts = np.searchsorted(shards[order], np.arange((1 << self.bits) + 1))
        for shard in np.flatnonzero(np.diff(cuts)):
            arrays = self._shard(int(shard))
            if not arrays or not len(arrays["key"]):
                continue
            at = order[cuts[shard]:cuts[shard + 1]]
            bucket = (keys[at] >> np.uint64(64 - _BUCKET_BITS)).astype(np.int64)
            wanted = (keys[at] >> np.uint64(32 - _BUCKET_BITS)).astype(np.uint32)
            low, end = (arrays["start"][bucket + k].astype(np.int64) for k in (0, 1))
            stored, high, last = arrays["key"], end.copy(), len(arrays["key"]) - 1
            for _ in range(int((end - low).max()).bit_length()):  # bisect all buckets at once
                middle = (low + high) >> 1
                less = (stored[np.minimum(middle, last)] < wanted) & (low < high)
                low, high = np.where(less, middle + 1, low), np.where(less, high, middle)
            hit = (low < end) & (stored[np.minimum(low, last)] == wanted)
            at, row = at[hit], low[hit]
            for column in range(self.columns):
                n = arrays["count"][column, row].astype(np.int64)
                full = np.flatnonzero(n == _FULL)
                place = np.searchsorted(arrays["large"][0], column * (last + 1) + row[full])
                n[full] = arrays["large"][1, place]
                found[column, at] = n
        return found
