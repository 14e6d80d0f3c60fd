"""Groups of near-duplicate documents: MinHash bands, odd sketches, exact sets.

A document is the set of its five-word shingles. MinHash samples of the sets
are banded to find documents that may be alike, and folded into odd sketches:
bitmaps in which each sample flips one bit. The bits in which two sketches
differ estimate how many samples differ, precisely where similarity is high, so
most chance meetings in a band end there. What is left forms small groups, in
which links are confirmed on the full sets.

Equal sets are one class from the start, so thousands of copies cost as much as
one. Groups of any size are cut into blocks, and each pair of blocks is one
unit of work; a unit returns no more links than it has documents.

Words are runs of anything but ASCII white space, A-Z read as a-z. A text of
fewer than five words is one shingle; null and empty texts have none and are
linked with nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobscope.llm.arrays import HashArrays, array_folder, shard_bits, shard_of, signed
from jobscope.llm.components import components
from jobscope.llm.tables import saved
from jobscope.llm.words import Words, mix, slices, split_words, windows
from jobscope.session import ship_package

SHINGLE = 5
BANDS, ROWS = 32, 4
SAMPLES = BANDS * ROWS
SKETCH_BITS = 512
#: Estimated similarity below which a pair is let go: over six standard errors under 0.75.
LET_GO = 0.5
#: Documents, or thousands of shingles, that one block of a group holds on average.
BLOCK = 1024

_SEEDS = mix(np.arange(1, SAMPLES + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_FLIPS = (_SEEDS >> np.uint64(32)).astype(np.uint32)
_ODDS = _SEEDS.astype(np.uint32) | np.uint32(1)


def shingle_sets(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text, sorted, and the offsets of the texts."""
    shingles, at = windows(words, SHINGLE)
    owner = words.owner()[at]
    for i in np.flatnonzero((words.counts > 0) & (words.counts < SHINGLE)):
        own = words.hashes[words.offsets[i]:words.offsets[i + 1]]
        whole = mix(np.bitwise_xor.reduce(own * np.arange(3, 3 + 2 * len(own), 2, dtype=np.uint64), keepdims=True))
        shingles, owner = np.append(shingles, whole), np.append(owner, i)
    order = np.lexsort((shingles, owner))
    shingles, owner = shingles[order], owner[order]
    new = np.ones(len(owner), dtype=bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (owner[1:] != owner[:-1])
    return shingles[new], np.searchsorted(owner[new], np.arange(len(words) + 1))


def samples(shingles: np.ndarray) -> np.ndarray:
    """MinHash samples of one non-empty set."""
    low = shingles.astype(np.uint32)
    least = np.full(SAMPLES, 0xFFFFFFFF, dtype=np.uint32)
    for at in range(0, len(low), 1024):
        hashed = (low[at:at + 1024] ^ _FLIPS[:, None]) * _ODDS[:, None]
        hashed ^= hashed >> np.uint32(15)
        np.minimum(least, (hashed * np.uint32(0x85EBCA6B)).min(axis=1), out=least)
    return least


def odd_sketches(least: np.ndarray) -> np.ndarray:
    """Parity bitmaps of rows of samples: each sample flips the bit that it hashes to."""
    bit = mix(least.astype(np.uint64) + _SEEDS) % np.uint64(SKETCH_BITS)
    row = np.arange(len(least), dtype=np.uint64)[:, None] * np.uint64(SKETCH_BITS)
    flips = np.bincount((bit + row).astype(np.int64).ravel(), minlength=len(least) * SKETCH_BITS)
    return np.packbits((flips & 1).astype(np.uint8).reshape(-1, SKETCH_BITS), axis=1)


def alike(one: np.ndarray, many: np.ndarray) -> np.ndarray:
    """Similarity that the sketch ``one`` and each of ``many`` are estimated to have."""
    differ = np.bitwise_count(many.view(np.uint64) ^ one.view(np.uint64)).sum(axis=1, dtype=np.int64)
    rest = np.maximum(1 - 2 * differ / SKETCH_BITS, 1e-9)
    return 1 + SKETCH_BITS / (4 * SAMPLES) * np.log(rest)


def _features(docs: DataFrame) -> DataFrame:
    """Per document: size and fingerprint of its set, band keys, odd sketch."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            shingles, offsets = shingle_sets(split_words(batch.column("text"), lower=True))
            sizes = np.diff(offsets)
            full = np.flatnonzero(sizes)
            least = np.zeros((len(full), SAMPLES), dtype=np.uint32)
            prints = np.zeros((len(sizes), 2), dtype=np.uint64)
            for k, i in enumerate(full):
                own = shingles[offsets[i]:offsets[i + 1]]
                least[k] = samples(own)
                prints[i] = own.sum(dtype=np.uint64), mix(own).sum(dtype=np.uint64)
            wide = least.reshape(len(full), BANDS, ROWS).astype(np.uint64)
            keys = np.arange(BANDS, dtype=np.uint64)
            for r in range(ROWS):
                keys = mix(keys + wide[:, :, r])
            bands: list = [None] * len(sizes)
            sketches: list = [None] * len(sizes)
            for i, own, sketch in zip(full, keys.view(np.int64), odd_sketches(least)):
                bands[i], sketches[i] = own, sketch.tobytes()
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes), pa.array(prints[:, 0].view(np.int64)),
                 pa.array(prints[:, 1].view(np.int64)), pa.array(bands, pa.list_(pa.int64())),
                 pa.array(sketches, pa.binary())],
                ["doc_id", "n_shingles", "print1", "print2", "bands", "sketch"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        task, "doc_id long, n_shingles long, print1 long, print2 long, bands array<long>, sketch binary")


def in_block_pairs(rows: DataFrame, group: str, weight: str) -> DataFrame:
    """Deal the rows of each group out so that every two of them meet in some unit.

    A group of total ``weight`` up to :data:`BLOCK` is one unit. A larger one is
    cut into blocks, and each row goes to the units of its block with every other.
    Units are told apart by the added column ``unit``.
    """
    sizes = saved(rows.groupBy(group).agg(F.count("doc_id").alias("_n"), F.sum(weight).alias("_w"))
                  .where("_n > 1").select(group, F.ceil(F.col("_w") / BLOCK).cast("int").alias("_blocks")), "groups")
    own = F.pmod(F.xxhash64("doc_id"), F.col("_blocks")).cast("int")
    return (rows.join(sizes, group).withColumn("_own", own)
            .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
            .withColumn("unit", F.xxhash64(group, F.least("_own", "_other"), F.greatest("_own", "_other")))
            .drop("_own", "_other", "_blocks"))


def _units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each unit, from a partition sorted by ``unit``."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        unit = batch.column("unit").to_numpy()
        cuts = np.concatenate([[0], np.flatnonzero(unit[1:] != unit[:-1]) + 1, [len(unit)]])
        if held and held[-1].column("unit")[-1].as_py() != unit[0]:
            yield pa.Table.from_batches(held)
            held = []
        for a, b in zip(cuts[:-1], cuts[1:]):
            if a:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(a, b - a))
    if held:
        yield pa.Table.from_batches(held)


def _links(rows: DataFrame, linker) -> DataFrame:
    """Apply ``linker`` to each unit; it returns pairs of positions in the unit."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = [], []
        for unit in _units(batches):
            if unit.num_rows > 1:
                ids = unit.column("doc_id").to_numpy()
                for i, near in linker(unit):
                    a.append(np.full(len(near), ids[i]))
                    b.append(ids[near])
                if len(a) > 10_000:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in (a, b)], ["a", "b"])
                    a, b = [], []
        if a:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in (a, b)], ["a", "b"])

    return rows.repartition("unit").sortWithinPartitions("unit").mapInArrow(task, "a long, b long")


def _walk(n: int, near) -> Iterator[tuple[int, np.ndarray]]:
    """Visit ``n`` rows along their links, each reached once.

    ``near(i, rest)`` says which of the rows ``rest``, not reached yet, are
    linked with row i. The links found span every connected part.
    """
    rest = np.arange(n)
    queue: list[int] = []
    while len(rest):
        if not queue:
            queue, rest = [int(rest[0])], rest[1:]
        i = queue.pop()
        linked = near(i, rest)
        if linked.any():
            yield i, rest[linked]
            queue += rest[linked].tolist()
            rest = rest[~linked]


def _link_by_sketch(unit: pa.Table) -> Iterator[tuple[int, np.ndarray]]:
    sketches = np.frombuffer(b"".join(unit.column("sketch").to_pylist()), dtype=np.uint8).reshape(unit.num_rows, -1)
    return _walk(unit.num_rows, lambda i, rest: alike(sketches[i], sketches[rest]) >= LET_GO)


def _link_by_set(unit: pa.Table) -> Iterator[tuple[int, np.ndarray]]:
    """Link sets that share at least 75 of 100 shingles of their union."""
    sets = [np.frombuffer(x, dtype=np.uint64) for x in unit.column("shingles").to_pylist()]
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, number = np.unique(np.concatenate(sets), return_inverse=True)
    holders = owner[np.argsort(number, kind="stable")]
    ends = np.cumsum(np.bincount(number))
    numbers = np.split(number, np.cumsum(sizes)[:-1])

    def near(i: int, rest: np.ndarray) -> np.ndarray:
        own = numbers[i]
        counts = np.diff(ends, prepend=0)[own]
        place = np.repeat(ends[own] - np.cumsum(counts), counts) + np.arange(counts.sum())
        shared = np.bincount(holders[place], minlength=len(sets))[rest]
        return 100 * shared >= 75 * (sizes[i] + sizes[rest] - shared)

    return _walk(len(sets), near)


def _stored(near: DataFrame) -> HashArrays:
    """Candidate groups (node, component) as a table that tasks look documents up in."""
    spark = near.sparkSession
    table = HashArrays(array_folder(spark, "candidates"), shard_bits(near.count()), {"near": "int64"})

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = mix(batch.column("node").to_numpy().view(np.uint64))
            yield pa.RecordBatch.from_arrays([pa.array(signed(keys)), batch.column("component")], ["key", "near"])

    rows = near.select("node", "component").mapInArrow(task, "key long, near long")
    table.write(rows.withColumn("shard", shard_of(F.col("key"), table.bits)).repartition(1 << table.bits, "shard"))
    return table


def _sets(docs: DataFrame, candidates: HashArrays) -> DataFrame:
    """The full sets of the documents in some candidate group; the others' texts go nowhere."""
    nowhere = np.iinfo(np.int64).min

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            ids = batch.column("doc_id").to_numpy()
            (near,) = candidates.get(mix(ids.view(np.uint64)), missing=nowhere)
            chosen = np.flatnonzero(near != nowhere)
            if not len(chosen):
                continue
            shingles, offsets = shingle_sets(split_words(batch.column("text").take(pa.array(chosen)), lower=True))
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[chosen]), pa.array(near[chosen]), pa.array(np.diff(offsets) / 1000 + 1),
                 pa.array([shingles[a:b].tobytes() for a, b in zip(offsets[:-1], offsets[1:])], pa.binary())],
                ["doc_id", "near", "weight", "shingles"])

    rows = docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(task, "doc_id long, near long, weight double, shingles binary")


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """Per document: ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the smallest ``doc_id`` reachable over links between
    documents whose sets are alike by 0.75 or more; that document is kept.
    """
    ship_package(docs.sparkSession)
    features = saved(_features(docs), "features")
    full = features.where("n_shingles > 0")
    classes = saved(full.groupBy("print1", "print2").agg(F.min("doc_id").alias("class")), "classes")
    first = full.join(classes.select(F.col("class").alias("doc_id")), "doc_id", "left_semi")

    met = saved(first.select("doc_id", F.explode("bands").alias("band")), "bands")
    shared = met.groupBy("band").agg(F.count("doc_id").alias("n")).where("n > 1").select("band")
    rows = (met.join(shared, "band").join(first.select("doc_id", "sketch"), "doc_id")
            .withColumn("weight", F.lit(1)))
    near = components(_links(in_block_pairs(rows, "band", "weight"), _link_by_sketch))

    sets = saved(_sets(docs, _stored(near)), "sets")
    linked = components(_links(in_block_pairs(sets, "near", "weight"), _link_by_set))

    classes = saved(classes.join(linked.withColumnRenamed("node", "class"), "class", "left")
                    .select("print1", "print2", F.coalesce("component", "class").alias("component")), "classes")
    return (features.select("doc_id", "n_shingles", "print1", "print2")
            .join(classes, ["print1", "print2"], "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The documents, all columns as given, with one of each group of near-duplicates.

    Every row counts as a document of its own, also one without ``doc_id`` or with
    that of another. A group keeps the row with the smallest ``doc_id``, and one
    without only where none has any. Null and empty texts are in no group and all stay.
    """
    rows = saved(docs.withColumn("_row", F.monotonically_increasing_id()), "rows")  # written, so that numbers last
    groups = near_duplicate_groups(rows.select(F.col("_row").alias("doc_id"), "text"))
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row"))
    kept = (rows.select("_row", "doc_id").join(groups.select(F.col("doc_id").alias("_row"), "component_id"), "_row")
            .groupBy("component_id").agg(first.alias("_first")).select("_first._row"))
    return rows.join(kept, "_row", "left_semi").select(*docs.columns)
