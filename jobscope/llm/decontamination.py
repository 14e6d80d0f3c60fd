"""Find passages of benchmark items in documents with Wu-Manber multi-pattern search.

The search works on words. Its patterns are all windows of ten consecutive
words of the items. A shift table over blocks of two words says how far the
search may jump; where it says zero, the block is the end of some window, the
windows with that ending are looked up in buckets, and the words themselves are
compared. Most of a clean text is jumped over.

Words are runs of ASCII letters and digits and of characters beyond ASCII, A-Z
read as a-z. An item of fewer words is one window; null and empty texts have no
words and are never hit.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobscope.llm.words import ALPHANUMERIC, Words, mix, slices, split_words
from jobscope.session import ship_package

#: Bytes of item text searched for in one pass; more items take more passes.
PASS_BYTES = 4 << 20
_TABLE = 1 << 20


class _Patterns:
    """All windows of one length, with their shift table and buckets."""

    def __init__(self, items: Words, at: np.ndarray, size: int):
        self.items, self.size, self.block = items, size, min(2, size)
        self.shift = np.full(_TABLE, size - self.block + 1, dtype=np.uint8 if size < 256 else np.int64)
        self.endings: dict[int, list[int]] = defaultdict(list)
        blocks = self.blocks(items.hashes)
        for back in range(size - self.block, -1, -1):
            slot = (blocks[at + size - 1 - back] % np.uint64(_TABLE)).astype(np.int64)
            np.minimum.at(self.shift, slot, back)
        for a, ending in zip(at.tolist(), blocks[at + size - 1].tolist()):
            self.endings[ending].append(a)

    def blocks(self, hashes: np.ndarray) -> np.ndarray:
        """Hash of the block that ends at each word."""
        if self.block == 1:
            return hashes
        before = np.concatenate([np.zeros(1, dtype=np.uint64), hashes])[:-1]
        return mix(before + (hashes << np.uint64(1)))

    def search(self, text: Words) -> Iterator[tuple[int, int]]:
        """Start of each occurrence in ``text``, with the item word where the window starts."""
        blocks = self.blocks(text.hashes)
        jumps = self.shift[(blocks % np.uint64(_TABLE)).astype(np.int64)].tolist()
        i, n = self.size - 1, len(jumps)
        while i < n:
            if jump := jumps[i]:
                i += jump
                continue
            start = i - self.size + 1
            for a in self.endings.get(int(blocks[i]), ()):
                if text.hashes[start] == self.items.hashes[a] and all(
                        text.word(start + k) == self.items.word(a + k) for k in range(self.size)):
                    yield start, a
            i += 1


class Searcher:
    """Finds every window of ``size`` words of the given items."""

    def __init__(self, ids: list[str], texts: list[str | None], size: int):
        items = split_words(pa.array(texts, pa.large_string()), lower=True, kind=ALPHANUMERIC)
        self.ids, self.owner = ids, items.owner()
        self.patterns = []
        counts = items.counts
        for length in np.unique(np.minimum(counts, size)):
            if length:
                chosen = np.flatnonzero(counts == length if length < size else counts >= size)
                at = np.concatenate([np.arange(items.offsets[i], items.offsets[i + 1] - length + 1)
                                     for i in chosen])
                self.patterns.append(_Patterns(items, at, int(length)))

    def find(self, text: Words) -> list[tuple[np.ndarray, set[str]]]:
        """For each text that has any: the positions of its hit words, and the items found."""
        found: dict[int, tuple[list[np.ndarray], set[str]]] = {}
        for p in self.patterns:
            for start, a in p.search(text):
                doc = int(np.searchsorted(text.offsets, start, side="right")) - 1
                if start + p.size <= text.offsets[doc + 1]:
                    spans, items = found.setdefault(doc, ([], set()))
                    spans.append(np.arange(start, start + p.size) - text.offsets[doc])
                    items.add(self.ids[self.owner[a]])
        none = (np.zeros(0, dtype=np.int64), set())
        return [(np.unique(np.concatenate(found[i][0])), found[i][1]) if i in found else none
                for i in range(len(text))]


def _passes(items: DataFrame) -> Iterator[tuple[list[str], list[str | None]]]:
    """The items in groups of bounded size, read partition by partition."""
    ids: list[str] = []
    texts: list[str | None] = []
    held = 0
    for row in items.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        ids.append(row[0] or "")
        texts.append(row[1])
        held += len(row[1] or "")
        if held >= PASS_BYTES:
            yield ids, texts
            ids, texts, held = [], [], 0
    yield ids, texts


def find_items(docs: DataFrame, items: DataFrame, keep: list[str], size: int = 10) -> DataFrame:
    """Add to the columns ``keep`` of ``docs`` what is found in its column ``text``.

    ``n_words``; ``hits``: positions of the words inside any occurrence of a
    window; ``items``: ids of the items they come from, sorted as strings.
    An empty table of items leaves every document without hits.
    """
    spark = docs.sparkSession
    ship_package(spark)
    rows = docs.select(*keep, F.col("text").alias("_text"), F.lit(0).cast("long").alias("n_words"),
                       F.expr("CAST(array() AS array<int>)").alias("hits"),
                       F.expr("CAST(array() AS array<string>)").alias("items"))
    for ids, texts in _passes(items):
        group = spark.sparkContext.broadcast((ids, texts))

        def task(batches: Iterator[pa.RecordBatch], group=group) -> Iterator[pa.RecordBatch]:
            searcher = Searcher(*group.value, size)
            for batch in slices(batches, "_text"):
                text = split_words(batch.column("_text"), lower=True, kind=ALPHANUMERIC)
                found = searcher.find(text)
                hits = [np.union1d(old, new).astype(np.int32) if old else new.astype(np.int32)
                        for old, (new, _) in zip(batch.column("hits").to_pylist(), found)]
                names = [sorted({*old, *new}) for old, (_, new) in zip(batch.column("items").to_pylist(), found)]
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c) for c in keep), batch.column("_text"), pa.array(text.counts),
                     pa.array(hits, pa.list_(pa.int32())), pa.array(names, pa.list_(pa.string()))],
                    [*keep, "_text", "n_words", "hits", "items"])

        rows = rows.mapInArrow(task, rows.schema)
    return rows.drop("_text")


def contamination(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Per document: how many words lie in benchmark passages, and which items they are from."""
    return find_items(docs, items, ["doc_id"]).select(
        "doc_id", "n_words", F.size("hits").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"))


def clean(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents, all columns as given, without those that hold a benchmark passage."""
    columns = docs.columns
    unique = [f"_c{i}" for i in range(len(columns))]
    renamed = docs.toDF(*unique).withColumn("text", F.col(unique[columns.index("text")]))
    found = find_items(renamed, items, unique).where(F.size("hits") == 0)
    return found.select(*unique).toDF(*columns)
