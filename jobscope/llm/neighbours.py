"""Nearest neighbours by cosine with a forest of sorted hash strings.

Every tree hashes a vector to a string of 64 signs of random projections. The
strings of a tree are kept sorted, so vectors that share a prefix lie together,
and near vectors tend to share long ones. A query descends in every tree to its
longest match, then ascends in all trees at once, a few bits at a time, and scores
what each shorter prefix adds. It stops when a vector nearer than its k-th best
would have shared a prefix of this length in some tree with near certainty. Where
vectors are clustered that is soon; where all are far apart, it takes a large
part of them.

The sorted arrays and the vectors are files in the shared folder, which the
searching workers map. Of equal vectors only the few with the smallest ids are
in the forest, as no others can be among the nearest.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobscope.llm.arrays import array_folder
from jobscope.session import ship_package

TREES = 64
#: Chance at which a vector nearer than the k-th best may have been missed.
MISSED = 0.1
_BITS = 64
#: Bits by which prefixes are shortened at a time.
_STEP = 3
#: Vectors scored at a time.
_CHUNK = 1 << 15


def usable(vector: Column, size: int | Column) -> Column:
    """Neither null, nor of another size, nor zero, nor with null or non-finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(vector) == size) & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _put(path: str, array: np.ndarray) -> None:
    part = f"{path}.{uuid.uuid4().hex}"
    with open(part, "wb") as f:
        np.save(f, array)
    os.replace(part, path)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


class Forest:
    """Reader and writer of the sorted arrays of all trees and of the vectors."""

    def __init__(self, folder: str, size: int, seed: int = 0):
        self.folder, self.size = folder, size
        self.planes = np.random.default_rng(seed).standard_normal((TREES, size, _BITS))
        self.pieces: list[list[str]] = [[] for _ in range(TREES)]
        self._open: dict[str, np.ndarray] = {}

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_open": {}}

    def strings(self, vectors: np.ndarray) -> np.ndarray:
        """Hash strings, one row per vector and one column per tree."""
        out = np.empty((len(vectors), TREES), dtype=np.uint64)
        for t in range(TREES):
            bits = np.packbits(vectors @ self.planes[t] > 0, axis=1)
            out[:, t] = bits.view(">u8").ravel()
        return out

    def array(self, name: str) -> np.ndarray:
        if name not in self._open:
            self._open[name] = np.asarray(np.load(os.path.join(self.folder, f"{name}.npy"), mmap_mode="r"))
        return self._open[name]

    def build(self, vectors: DataFrame, parts: int) -> None:
        """Store ``vectors`` (vec_id, embedding). Pieces have a fixed order, so a task can be run again."""
        def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            ids, rows = [np.zeros(0, dtype=np.int64)], [np.zeros((0, self.size), dtype=np.float32)]
            piece, at = TaskContext.get().partitionId(), 0
            for batch in batches:
                own = _matrix(batch.column("embedding"))
                keys = self.strings(own.astype(np.float64)) ^ np.uint64(1 << 63)  # in the order of signed longs
                place = (piece << 32) + at + np.arange(len(own))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.tile(np.arange(TREES, dtype=np.int32), len(own))),
                     pa.array(keys.ravel().view(np.int64)), pa.array(np.repeat(place, TREES))], ["tree", "key", "place"])
                ids.append(batch.column("vec_id").to_numpy())
                rows.append(own)
                at += len(own)
            stored = np.concatenate(rows)
            for name, array in (("ids", np.concatenate(ids)), ("vectors", stored),
                                ("lengths", np.linalg.norm(stored.astype(np.float64), axis=1).astype(np.float32))):
                _put(os.path.join(self.folder, f"{name}-{piece}.npy"), array)

        def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            piece = TaskContext.get().partitionId()
            table = pa.Table.from_batches(batches, pa.schema([("tree", pa.int32()), ("key", pa.int64()), ("place", pa.int64())]))
            tree = table["tree"].to_numpy()
            for t in np.unique(tree):
                own = table.slice(int(np.searchsorted(tree, t)), int((tree == t).sum()))
                name = f"tree-{t}-{piece:06d}"
                _put(os.path.join(self.folder, f"{name}-keys.npy"), own["key"].to_numpy().view(np.uint64) ^ np.uint64(1 << 63))
                _put(os.path.join(self.folder, f"{name}-places.npy"), own["place"].to_numpy())
                yield pa.RecordBatch.from_pydict({"tree": pa.array([t], pa.int32()), "name": [name]})

        rows = (vectors.repartition(parts, "vec_id").sortWithinPartitions("vec_id")
                .mapInArrow(store, "tree int, key long, place long"))
        order = ["tree", "key", "place"]
        for t, name in (rows.repartitionByRange(parts, *order).sortWithinPartitions(*order)
                        .mapInArrow(sort, "tree int, name string").orderBy("name").collect()):  # names of files only
            self.pieces[t].append(name)

    def _score(self, places: np.ndarray, query: np.ndarray, least: float, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and cosines of those stored vectors that may be among the ``k`` best and reach ``least``.

        Single precision, whose error is far below 1e-4, says which to score exactly.
        """
        found = []
        piece = places >> 32
        cuts = np.concatenate([[0], np.flatnonzero(piece[1:] != piece[:-1]) + 1, [len(piece)]])
        unit = (query / np.sqrt((query * query).sum())).astype(np.float32)
        for a, b in zip(cuts[:-1], cuts[1:]):
            rows = places[a:b] & 0xFFFFFFFF
            own = self.array(f"vectors-{piece[a]}")[rows]
            near = (own @ unit) / self.array(f"lengths-{piece[a]}")[rows]
            floor = max(least, np.partition(near, -k)[-k] if len(near) > k else -1) - 1e-4
            best = np.flatnonzero(near >= floor)
            own = own[best].astype(np.float64)
            exact = (own * query).sum(axis=1) / np.sqrt((own * own).sum(axis=1) * (query * query).sum())
            found.append((self.array(f"ids-{piece[a]}")[rows[best]], exact))
        return tuple(np.concatenate(x) for x in zip(*found))

    def search(self, vec_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and cosines of the ``k`` nearest found, nearest first, ties to the smaller id."""
        trees = [(int(s), [(self.array(f"{n}-keys"), self.array(f"{n}-places")) for n in names])
                 for s, names in zip(self.strings(query[None])[0], self.pieces)]
        seen = [[(0, 0)] * len(pieces) for _, pieces in trees]
        ids, scores = np.zeros(0, dtype=np.int64), np.zeros(0)
        depth = max((_BITS - (own ^ int(keys[i])).bit_length() for own, pieces in trees for keys, _ in pieces
                     for at in [int(np.searchsorted(keys, np.uint64(own)))]
                     for i in (at - 1, at) if 0 <= i < len(keys)), default=0)
        while True:
            new = []
            for (own, pieces), old in zip(trees, seen):
                low = own >> (_BITS - depth) << (_BITS - depth)
                after = low + (1 << (_BITS - depth))
                edges = np.array([low, after & ((1 << _BITS) - 1)], dtype=np.uint64)
                for j, (keys, places) in enumerate(pieces):
                    a, b = keys.searchsorted(edges).tolist()
                    b = len(keys) if after >> _BITS else b
                    before = old[j] if old[j][0] < old[j][1] else (a, a)
                    new += [places[x:y] for x, y in ((a, before[0]), (before[1], b)) if x < y]
                    old[j] = (a, b)
            found = np.concatenate(new) if new else np.zeros(0, dtype=np.int64)
            for at in range(0, len(found), _CHUNK):
                least = scores[-1] if len(ids) == k else -1.0
                own_ids, own_scores = self._score(np.unique(found[at:at + _CHUNK]), query, least, k + 1)
                other = own_ids != vec_id
                ids, first = np.unique(np.concatenate([ids, own_ids[other]]), return_index=True)
                scores = np.concatenate([scores, own_scores[other]])[first]
                order = np.lexsort((ids, -scores))[:k]
                ids, scores = ids[order], scores[order]
            enough = 0
            if len(ids) == k:
                # Vectors with this cosine agree in a sign with the chance ``agree``.
                agree = 1 - np.arccos(np.clip(scores[-1], -1, 1)) / np.pi
                shared = 1 - MISSED ** (1 / TREES)
                enough = _BITS if agree > 1 - 1e-9 else int(np.log(shared) / np.log(max(agree, 1e-9)))
            if depth <= max(enough, 0):
                break
            depth = max(enough, depth - _STEP, 0)
        return ids, scores


def nearest(vectors: DataFrame, queries: Column, k: int = 5) -> DataFrame:
    """For each row of ``vectors`` (vec_id, embedding) where ``queries`` holds, its ``k`` nearest others.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the cosine.
    Vectors that are null, zero, or hold null or non-finite components take no part,
    nor do those of another size than most; of two equally frequent sizes the larger
    counts. Repeated rows count once.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    vectors = vectors.where(F.col("vec_id").isNotNull())
    own = F.size("embedding")
    sizes = vectors.where(usable(F.col("embedding"), own)).groupBy(own.alias("size")).agg(F.count("vec_id").alias("n"))
    usual = sizes.orderBy(F.desc("n"), F.desc("size")).first()
    size = usual["size"] if usual else 0
    rows = (vectors.where(usable(F.col("embedding"), size))
            .groupBy(F.col("vec_id").cast("long")).agg(F.min("embedding").alias("embedding")))
    same = Window.partitionBy("embedding").orderBy("vec_id")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    forest = Forest(array_folder(spark, "forest"), size)
    forest.build(rows.withColumn("n", F.row_number().over(same)).where(F.col("n") <= k + 1).drop("n"),
                 parts)
    # By a hash of its own: after grouping by vec_id, rows dealt by that would stay where they are, few to a task.
    asked = rows.where(queries).repartition(parts, F.xxhash64("vec_id"))

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(q, *forest.search(q, v, k)) for q, v in zip(
                batch.column("vec_id").to_pylist(), _matrix(batch.column("embedding")).astype(np.float64))]
            for q, ids, scores in found:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(ids), q)), pa.array(np.arange(1, len(ids) + 1, dtype=np.int32)),
                     pa.array(ids), pa.array(scores)], ["query_id", "rank", "vec_id", "score"])

    return asked.mapInArrow(task, "query_id long, rank int, vec_id long, score double")
