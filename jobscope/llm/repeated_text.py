"""Remove passages that an earlier document already has.

A passage is a window of ``size`` consecutive words. Windows of half that
length are counted first, and only where one is repeated is it extended to
twice its length and counted again; most text drops out at the first length.
The first length looks at one window in about thirteen: of the half-length
windows inside each full one, only that with the smallest hash. Two equal
full windows choose the same one, so none is missed.

Words are runs of anything but ASCII white space, compared unchanged. Null,
empty and short texts have no window and lose nothing. Where ``doc_id`` is null
the document counts as later than all others.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobscope.llm.arrays import HashArrays, array_folder, shard_bits, signed
from jobscope.llm.words import Words, slices, split_words, windows
from jobscope.session import ship_package

LAST = np.iinfo(np.int64).max
#: Windows that a task combines before it hands them to the shuffle.
COMBINE = 2_000_000
#: About how many bytes of text there are for each window that is looked at.
WINDOW_BYTES = 80


def _chosen(words: Words, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and start of each window of ``size`` words, and the smallest half-length hash in it."""
    full, at = windows(words, size)
    if not len(at):
        return full, at, full
    half = size // 2
    short, there = windows(words, half)
    least = np.full(len(words.hashes), ~np.uint64(0), dtype=np.uint64)
    least[there] = short
    width, span = size - half + 1, 1
    while span < width:  # minimum over ever wider runs of windows, up to ``width``
        step = min(span, width - span)
        least[:-step] = np.minimum(least[:-step], least[step:])
        span += step
    return full, at, least[at]


def _ids(batch: pa.RecordBatch) -> np.ndarray:
    return pc.fill_null(batch.column("doc_id"), LAST).to_numpy(zero_copy_only=False)


def _repeated(docs: DataFrame, size: int, known: HashArrays | None, table: HashArrays) -> int:
    """Store the windows that occur in several documents, with the smallest ``doc_id``.

    Without ``known`` these are the chosen half-length windows; with it, the
    full windows whose chosen half is in ``known``. A task combines equal
    windows before the shuffle, so a passage that many documents share reaches
    its shard as a few rows.
    """
    bits = table.bits

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def combined() -> pa.RecordBatch:
            keys, ids = (np.concatenate(x) for x in zip(*held))
            held.clear()
            order = np.lexsort((ids, keys))
            keys, ids = keys[order], ids[order]
            first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else order
            last = np.append(first[1:], len(keys))[:len(first)] - 1
            shard = (keys[first] >> np.uint64(64 - bits)).astype(np.int32) if bits else np.zeros(len(first), np.int32)
            return pa.RecordBatch.from_arrays(
                [pa.array(x) for x in (shard, signed(keys[first]), ids[first], ids[last])],
                ["shard", "key", "first", "last"])

        for batch in slices(batches):
            words = split_words(batch.column("text"), lower=False)
            full, at, least = _chosen(words, size)
            ids = _ids(batch)[words.owner()[at]]
            if known is None:
                new = np.concatenate([[True], (least[1:] != least[:-1]) | (ids[1:] != ids[:-1])])[:len(at)]
                held.append((least[new], ids[new]))
            else:
                new = _is_known(known, least)
                held.append((full[new], ids[new]))
            if sum(len(k) for k, _ in held) >= COMBINE:
                yield combined()
        if held:
            yield combined()

    rows = docs.select("doc_id", "text").mapInArrow(task, "shard int, key long, first long, last long")
    return table.write(rows.repartition(1 << bits, "shard").groupBy("shard", "key")
                       .agg(F.min("first").alias("first"), F.max("last").alias("last"))
                       .where("first < last"))


def _is_known(known: HashArrays, keys: np.ndarray) -> np.ndarray:
    """Whether each key is in ``known``; neighbours are mostly equal, so runs are looked up once."""
    if not len(keys):
        return np.zeros(0, dtype=bool)
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    there = known.get(keys[starts], missing=LAST)[0] != LAST
    return np.repeat(there, np.diff(np.append(starts, len(keys))))


def remove_repeats(docs: DataFrame, size: int = 50) -> DataFrame:
    """Per document: ``n_words``, ``n_removed`` and ``text``, its kept words joined by one space.

    A word goes if a window over it also starts in a document with a smaller
    ``doc_id``. All windows are judged on the texts as given.
    """
    spark = docs.sparkSession
    ship_package(spark)
    folder = array_folder(spark, "repeated-text")
    size_of_all = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = max((int(spark.conf.get("spark.sql.shuffle.partitions")) - 1).bit_length(), shard_bits(size_of_all // WINDOW_BYTES))
    half = HashArrays(os.path.join(folder, "half"), bits, {"first": "int64"})
    full = HashArrays(os.path.join(folder, "full"), bits, {"first": "int64"})
    if _repeated(docs, size, None, half):
        _repeated(docs, size, half, full)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = split_words(batch.column("text"), lower=False)
            keys, at, least = _chosen(words, size)
            known = _is_known(half, least)
            keys, at = keys[known], at[known]
            at = at[full.get(keys, missing=LAST)[0] < _ids(batch)[words.owner()[at]]]
            edges = np.zeros(len(words.hashes) + 1, dtype=np.int64)
            np.add.at(edges, at, 1)
            np.add.at(edges, at + size, -1)
            kept = np.cumsum(edges[:-1]) == 0
            removed = np.concatenate([[0], np.cumsum(~kept)])[words.offsets]
            texts = []
            for i, text in enumerate(batch.column("text")):
                a, b = words.offsets[i], words.offsets[i + 1]
                own = (text.as_py() or "").encode().split()
                texts.append(b" ".join(own if kept[a:b].all() else
                                       [own[k] for k in np.flatnonzero(kept[a:b])]).decode())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(words.counts), pa.array(np.diff(removed)), pa.array(texts, pa.string())],
                ["doc_id", "n_words", "n_removed", "text"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        task, f"doc_id {kind}, n_words long, n_removed long, text string")
