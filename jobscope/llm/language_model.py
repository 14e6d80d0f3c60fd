"""Perplexity of documents under an interpolated modified Kneser-Ney n-gram model.

N-grams are counted in Spark. Counts and context totals are stored as sorted
hash arrays in the shared folder and mapped by the workers that score, so that
neither the driver nor a worker ever holds the model.

Words are runs of anything but ASCII white space, A-Z read as a-z. Every text
ends in one end token, which is scored too; a null or empty text is just that.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobscope.llm.arrays import SHARD_KEYS, HashArrays, array_folder, by_shard, shard_bits, shard_of, signed
from jobscope.llm.packed import PackedCounts
from jobscope.llm.words import Words, mix, slices, split_words
from jobscope.session import ship_package

END = np.uint64(0x9E3779B97F4A7C15)
#: Number of the word before a text; shards of words are far too small to give it to another.
BEGIN = np.uint64(0xFFFFFF)
#: Words or n-grams that a counting task combines before it hands them to the shuffle.
COMBINE = 2_000_000
#: Occurrences of a word whose followers may lie at one place; a more frequent word has more places.
SPREAD = SHARD_KEYS // 4


def _tokens(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts, each followed by the end token, and the texts' offsets."""
    offsets = words.offsets + np.arange(len(words) + 1)
    tokens = np.full(offsets[-1], END, dtype=np.uint64)
    tokens[np.arange(len(words.hashes)) + words.owner()] = words.hashes
    return tokens, offsets


def _number(words: HashArrays, spread: int, tokens: np.ndarray) -> tuple[np.ndarray, ...]:
    """Per distinct token: a small number (zero: unknown), over how many places its followers are spread,
    and its count. The last array leads from the tokens to these."""
    distinct, at = np.unique(tokens, return_inverse=True)
    (n,) = words.get(distinct)
    return words.number(distinct), (1 + n // spread).astype(np.uint64), n, at


@dataclass
class Grams:
    """The n-grams that end at each token: ``words[-1]`` is the token, ``words[-2]`` the one before it.

    An n-gram lies at a place that its last context word chooses, so that one task
    has all counts of that word's company. A frequent word has several places: the
    word before it chooses among them for ``wide`` n-grams (three words or more),
    the word after it for ``near`` ones (two words).
    """

    words: list[np.ndarray]
    wide: np.ndarray
    near: np.ndarray


def _grams(ids: np.ndarray, spread: np.ndarray, offsets: np.ndarray, order: int) -> Grams:
    """N-grams of ``order`` words; begin words stand before the first word of a text."""
    words = [ids]
    for _ in range(max(order, 3) - 1):
        before = np.empty_like(ids)
        before[1:] = words[0][:-1]
        before[offsets[:-1]] = BEGIN
        words.insert(0, before)
    parts = np.empty_like(spread)
    parts[1:] = spread[:-1]
    parts[offsets[:-1]] = spread[offsets[1:] - 1]  # as many texts begin as end
    wide, near = (mix(mix(words[-2]) + mix(words[k]) % parts) for k in (-3, -1))
    return Grams(words[-order:], wide, near)


def _key(words: list[np.ndarray]) -> np.ndarray:
    key = mix(words[0] + np.uint64(len(words)))
    for word in words[1:]:
        key = mix(key * np.uint64(0x9FB21C651E98DF25) + word)
    return key


@dataclass
class Level:
    """N-grams of one size: their counts, the sums of their contexts, and the three discounts."""

    size: int
    grams: PackedCounts
    contexts: PackedCounts | None
    discounts: np.ndarray


@dataclass
class Model:
    """A fitted model. ``tokens``: training tokens; ``vocabulary``: distinct ones, the end included.

    ``company``: the sums over all single words, which have no context.
    """

    order: int
    spread: int
    words: HashArrays
    levels: list[Level]
    company: np.ndarray
    tokens: int
    vocabulary: int

    def score(self, words: Words) -> tuple[np.ndarray, ...]:
        """Per text: tokens, known tokens, add-one unigram and model log10 probability."""
        tokens, offsets = _tokens(words)
        numbers, spread, count, at = _number(self.words, self.spread, tokens)
        count = count[at]
        base = np.log10((count + 1.0) / (self.tokens + self.vocabulary + 1.0))
        p = np.full(len(tokens), 1.0 / (self.vocabulary + 1))
        grams = _grams(numbers[at], spread[at], offsets, self.order)
        single = np.append(numbers, BEGIN)  # what concerns one word alone is looked up once for each
        before = np.empty_like(at)
        before[1:] = at[:-1]
        before[offsets[:-1]] = len(numbers)
        n = np.zeros(len(tokens), dtype=np.int64)
        for level in self.levels:
            gram = grams.words[-level.size:]
            place = grams.near if level.size == 2 else grams.wide
            if level.size == 1:
                sums = np.repeat(self.company[:, None], len(tokens), axis=1)
            else:
                sums = (level.contexts.get(mix(single), _key([single]))[:, before] if level.size == 2
                        else level.contexts.get(place, _key(gram[:-1])))
                known = np.empty(len(tokens), dtype=bool)
                known[1:] = n[:-1] > 0
                known[offsets[:-1]] = self.tokens > 0
                sums[:2, known & (sums[0] == 0)] = 1  # contexts seen once are not stored
            n = (level.grams.get(mix(single), _key([single]))[0, at] if level.size == 1
                 else level.grams.get(place, _key(gram))[0])
            held = np.maximum(n - level.discounts[np.minimum(n, 3)], 0)
            total, rest = np.maximum(sums[0], 1), level.discounts[1:] @ sums[1:]
            p = np.where(sums[0] > 0, held / total + rest / total * p, p)
        sums = [np.add.reduceat(x, offsets[:-1]) for x in ((count > 0).astype(np.int64), base, np.log10(p))]
        return np.diff(offsets), *sums


def _count_words(docs: DataFrame) -> DataFrame:
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def combined() -> pa.RecordBatch:
            keys, n = np.unique(np.concatenate(held), return_counts=True)
            held.clear()
            return pa.RecordBatch.from_arrays([pa.array(signed(keys)), pa.array(n)], ["key", "n"])

        for batch in slices(batches):
            held.append(_tokens(split_words(batch.column("text"), lower=True))[0])
            if sum(map(len, held)) >= COMBINE:
                yield combined()
        if held:
            yield combined()

    return docs.select("text").mapInArrow(task, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def _groups(key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order that brings equal keys together, and where each of them starts in it."""
    order = np.argsort(key)
    key = key[order]
    return order, np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))


def _distinct(words: list[np.ndarray], *n: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Distinct n-grams, with the sum of ``n`` or, without it, the number of rows of each."""
    order, first = _groups(_key(words))
    rows = np.diff(np.append(first, len(order)))
    return [w[order[first]] for w in words], np.add.reduceat(n[0][order].astype(np.int64), first) if n else rows


def _packed(columns: list[np.ndarray]) -> bytes:
    """Numbers as bytes of equal weight side by side, which compress well when the first column is sorted."""
    columns = [np.diff(columns[0], prepend=np.uint64(0)), *columns[1:]]
    raw = np.stack(columns).view(np.uint8).reshape(len(columns), -1, 8).transpose(0, 2, 1)
    return len(columns[0]).to_bytes(8, "little") + pa.compress(raw.tobytes(), codec="zstd", asbytes=True)


def _unpacked(data: bytes, columns: int) -> np.ndarray:
    rows = int.from_bytes(data[:8], "little")
    raw = pa.decompress(data[8:], decompressed_size=columns * rows * 8, codec="zstd", asbytes=True)
    planes = np.frombuffer(raw, dtype=np.uint8).reshape(columns, 8, rows)
    made = planes.transpose(0, 2, 1).copy().view(np.uint64)[:, :, 0]
    made[0] = np.cumsum(made[0], dtype=np.uint64)
    return made


def _count_grams(docs: DataFrame, words: HashArrays, spread: int, order: int, bits: int) -> DataFrame:
    """N-grams of ``order`` words with their counts, packed, for the shards of their places.

    ``role`` says what a shard does with them: 1 for n-grams of three words and
    more, 2 for those of two, 0 for both, where the two have the same place. A task
    combines its n-grams first, so a frequent one reaches its shard as a few rows.
    """
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[list[np.ndarray]] = []

        def combined() -> pa.RecordBatch:
            columns = [np.concatenate(x) for x in zip(*held)]
            held.clear()
            # By target, then context, then a hash of the rest. Where that is too short to tell
            # two n-grams apart, one may stay in two rows, which its shard adds up.
            low = np.uint64(42 - bits)
            by = np.argsort((columns[0] << np.uint64(62 - bits)) | ((columns[1] & ((np.uint64(1) << low) - np.uint64(1)))
                            << np.uint64(20)) | (_key(columns[2:]) >> np.uint64(44)))
            columns = [c[by] for c in columns]
            new = np.ones(len(by), dtype=bool)
            new[1:] = np.any([c[1:] != c[:-1] for c in columns], axis=0)
            first = np.flatnonzero(new)
            target, *columns = (c[first] for c in columns)
            columns.append(np.diff(np.append(first, len(by))).astype(np.uint64))
            targets, at = np.unique(target, return_index=True)
            parts = [_packed([c[a:b] for c in columns]) for a, b in zip(at, np.append(at[1:], len(target)))]
            return pa.RecordBatch.from_arrays(
                [pa.array((targets // 3).astype(np.int32)), pa.array((targets % 3).astype(np.int32)),
                 pa.array(parts, pa.binary())], ["shard", "role", "grams"])

        for batch in slices(batches):
            tokens, offsets = _tokens(split_words(batch.column("text"), lower=True))
            numbers, places, _, at = _number(words, spread, tokens)
            grams = _grams(numbers[at], places[at], offsets, order)
            columns = [grams.words[-2], *grams.words[:-2], grams.words[-1]]
            wide, near = ((x >> np.uint64(64 - bits) if bits else x * np.uint64(0)) * np.uint64(3)
                          for x in (grams.wide, grams.near))
            apart = wide != near
            held.append([np.where(apart, near + np.uint64(2), near), *columns])
            if order > 2:
                held.append([wide[apart] + np.uint64(1), *(c[apart] for c in columns)])
            if sum(len(x[0]) for x in held) >= COMBINE:
                yield combined()
        if held:
            yield combined()

    return (docs.select("text").mapInArrow(task, "shard int, role int, grams binary")
            .repartitionById(1 << bits, F.col("shard")))


def _discounts(n1: float, n2: float, n3: float, n4: float) -> np.ndarray:
    """Discounts for counts 0, 1, 2 and 3 or more; a level too small for them takes one half."""
    if not (n1 and n2 and n3 and n4):
        return np.array([0, 0.5, 0.5, 0.5])
    y = n1 / (n1 + 2 * n2)
    return np.clip([0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3], 0, [0, 1, 2, 3])


_SUMS = ["n", "n1", "n2", "n3", "n4"]


def _sums(n: np.ndarray, by: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per distinct ``by``: its first row, and the sum of ``n`` and the rows with n = 1, n = 2, and n >= 3."""
    order, first = _groups(by)
    n = n[order]
    return order[first], np.stack([np.add.reduceat(x.astype(np.int64), first) for x in (n, n == 1, n == 2, n >= 3)])


def _rows(kind: str, key: np.ndarray, *sums: np.ndarray) -> pa.RecordBatch:
    """Sums that several shards may share: of a context word, of a word's company, or of a whole level."""
    columns = [*sums, *[np.zeros(len(key), dtype=np.int64)] * (len(_SUMS) - len(sums))]
    return pa.RecordBatch.from_arrays([pa.array([kind] * len(key), pa.string()), pa.array(key.astype(np.int64)),
                                       *map(pa.array, columns)], ["kind", "key", *_SUMS])


def _seen(size: int, n: np.ndarray) -> pa.RecordBatch:
    return _rows("level", np.array([size]), *(np.array([x]) for x in (n.sum(), *((n == k).sum() for k in (1, 2, 3, 4)))))


def _store(packed: DataFrame, tables: dict[str, PackedCounts], order: int) -> DataFrame:
    """Write the n-grams of two words and more, and return what is left to add up across shards."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: dict[int, dict[int, list[np.ndarray]]] = {}
        for batch in batches:
            for shard, role, grams in zip(*(c.to_pylist() for c in batch.columns)):
                parts.setdefault(shard, {}).setdefault(role, []).append(_unpacked(grams, order + 1))
        for shard in sorted(parts):
            roles = parts.pop(shard)
            for role in (1, 2):
                if not (mine := roles.get(0, []) + roles.get(role, [])):
                    continue
                context, *others, n = np.concatenate(mine, axis=1)
                words, n = _distinct([*others[:-1], context, others[-1]], n)
                for size in range(order, 2 if role == 1 else 1, -1):
                    if (size > 2) == (role == 1):
                        tables[f"grams-{size}"].put(shard, _key(words), n)
                        yield _seen(size, n)
                        first, sums = _sums(n, _key(words[:-1]))
                        if size > 2:
                            more = sums[0] > 1
                            tables[f"contexts-{size}"].put(shard, _key([w[first[more]] for w in words[:-1]]), *sums[:, more])
                        else:
                            yield _rows("context", words[0][first], *sums)
                            yield _rows("word", *np.unique(words[1], return_counts=True))
                    if size > 2:
                        words, n = _distinct(words[1:])

    return (packed.mapInArrow(task, "kind string, key long, " + ", ".join(f"{c} long" for c in _SUMS))
            .groupBy("kind", "key").agg(*[F.sum(c).alias(c) for c in _SUMS]))


def _store_words(rows: DataFrame, table: PackedCounts) -> None:
    """Write the sums of single words, each at the place that its number gives."""
    names = _SUMS[:table.columns]

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = mix(batch.column("key").to_numpy().view(np.uint64))
            shard = place >> np.uint64(64 - table.bits) if table.bits else place * np.uint64(0)
            yield pa.RecordBatch.from_arrays([pa.array(shard.astype(np.int32)), *batch.columns], ["shard", "key", *names])

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, (key, *sums) in by_shard(batches, ["key", *names]):
            table.put(shard, _key([key.view(np.uint64)]), *sums)
            yield pa.RecordBatch.from_pydict({"n": [len(key)]})

    schema = ", ".join(f"{c} long" for c in ["key", *names])
    (rows.select("key", *names).mapInArrow(places, f"shard int, {schema}")
     .repartitionById(1 << table.bits, F.col("shard")).mapInArrow(task, "n long").agg(F.sum("n")).collect())


def fit(docs: DataFrame, order: int = 3) -> Model:
    """Count the n-grams of the column ``text`` of ``docs`` and store the model; ``order`` is 2 or more.

    The highest order keeps its counts; a lower order counts in how many
    different words' company an n-gram occurs. ``docs`` may be empty: every
    token then has the same probability.
    """
    if order < 2:
        raise ValueError("the model needs an order of 2 or more")
    spark = docs.sparkSession
    ship_package(spark)
    folder = array_folder(spark, "language-model")
    words = _count_words(docs).persist()
    tokens, vocabulary = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("key")).first()
    table = HashArrays(os.path.join(folder, "words"), shard_bits(vocabulary), {"n": "int64"})
    by_key = words.withColumn("shard", shard_of(F.col("key"), table.bits))
    table.write(by_key.repartition(1 << table.bits, "shard"))
    words.unpersist()

    def counts(name: str, bits: int, columns: int = 1) -> PackedCounts:
        return PackedCounts(os.path.join(folder, name), bits, columns)

    bits, spread = shard_bits(tokens), SPREAD
    tables = {f"grams-{size}": counts(f"grams-{size}", bits) for size in range(2, order + 1)}
    tables |= {f"contexts-{size}": counts(f"contexts-{size}", bits, 4) for size in range(3, order + 1)}
    tables |= {"grams-1": counts("grams-1", table.bits), "contexts-2": counts("contexts-2", table.bits, 4)}
    path = "file:" + os.path.join(folder, "sums")
    _store(_count_grams(docs, table, spread, order, bits), tables, order).write.parquet(path)
    sums = spark.read.parquet(path)
    company = sums.where("kind = 'word'")
    _store_words(company, tables["grams-1"])
    _store_words(sums.where("kind = 'context' AND n > 1"), tables["contexts-2"])
    seen = {r["key"]: r for r in sums.where("kind = 'level'").collect()}  # one row per order
    single = company.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count_if(F.col("n") >= 3).alias("more"),
                         *[F.count_if(F.col("n") == k).alias(f"n{k}") for k in (1, 2, 3, 4)]).first()
    levels = [Level(size, tables[f"grams-{size}"], tables.get(f"contexts-{size}"), _discounts(
        *[float(r[c]) if r else 0.0 for c in _SUMS[1:]])) for size in range(1, order + 1)
        for r in [single if size == 1 else seen.get(size)]]
    return Model(order, spread, table, levels, np.array([single[c] for c in ("n", "n1", "n2", "more")]), int(tokens), int(vocabulary))


def score(docs: DataFrame, model: Model, keep: list[str]) -> DataFrame:
    """Score the column ``text`` of every row; the columns ``keep`` are carried along.

    Adds ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score``, ``score``
    (log10 probability of the text) and ``perplexity``.
    """
    ship_package(docs.sparkSession)
    schema = docs.select(*keep).schema
    for name, kind in (("n_tokens", "long"), ("n_known", "long"), ("base_score", "double"), ("score", "double")):
        schema = schema.add(name, kind)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            scores = model.score(split_words(batch.column("text"), lower=True))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), *map(pa.array, scores)],
                                             schema.names)

    text = F.col("text").alias("text")
    return (docs.select(*keep, text).mapInArrow(task, schema)
            .withColumn("train_tokens", F.lit(model.tokens).cast("long"))
            .withColumn("perplexity", F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens"))))


def held_out(key: Column, parts: int = 7, part: int = 2) -> Column:
    """True for the rows that a fixed hash of their key keeps from training."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % parts == part, F.lit(False))


def score_documents(docs: DataFrame, order: int = 3) -> DataFrame:
    """Fit on the documents that are not held out and score all of them.

    A document's score is log10 of its probability; ``base_score`` is that of
    an add-one unigram model for comparison. Repeated rows are scored alike.
    """
    docs = docs.select("doc_id", "text", held_out(F.col("doc_id")).alias("held_out"))
    model = fit(docs.where(~F.col("held_out")), order)
    return score(docs, model, ["doc_id", "held_out"])
