"""How does the vocabulary of each source differ from the others of its language?

Terms are runs of ASCII letters and of characters beyond ASCII, A-Z read as a-z.
A language keeps the terms found in enough of its documents. Sorted, they become
transducers (:mod:`jobscope.llm.transducer`), and all texts are read again through
those to count each kept term per source. Terms are known by their ordinals from
then on: they are small to shuffle, and break ties in the order of the terms.

Shares are whole billionths, with one added to every count, so all arithmetic is
exact. The divergence of share p from share q is (p - q)**2 / q, rounded down.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobscope.llm.tables import saved
from jobscope.llm.transducer import Vocabulary, vocabulary
from jobscope.llm.words import Words, slices, split_words
from jobscope.operators.common import small_side
from jobscope.session import ship_package

#: ASCII letters, and every byte of a character beyond ASCII.
LETTERS = np.zeros(256, dtype=bool)
LETTERS[65:91] = LETTERS[97:123] = LETTERS[128:] = True
#: Billionths: what the shares of a group add up to, about.
WHOLE = 1_000_000_000
#: Rows that a task holds back to add up equal ones before it hands them on.
COMBINE = 1_000_000
#: Counts (terms times sources) that one task compares at a time.
CELLS = 1 << 18


def _by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, pa.RecordBatch]]:
    """The documents of a few megabytes, split by language and sorted by source."""
    for batch in slices(batches):
        for lang in pc.unique(batch.column("lang")):
            own = batch.filter(pc.equal(batch.column("lang"), lang))
            yield lang.as_py(), own.sort_by("source") if "source" in own.schema.names else own


def _grouped(words: Words, group: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bring equal words together, and of each word those of the same ``group`` (ascending over the texts).

    Returns the order of the words, and where in it a new word and a new word or group start.
    """
    order = np.argsort(words.hashes, kind="stable")
    hashes, of = words.hashes[order], group[words.owner()[order]]
    new = np.ones((2, len(order)), dtype=bool)
    new[0, 1:] = hashes[1:] != hashes[:-1]
    new[1, 1:] = new[0, 1:] | (of[1:] != of[:-1])
    return order, new[0], new[1]


def document_frequencies(docs: DataFrame) -> DataFrame:
    """Per ``lang`` and ``term``: the number of documents that have it."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.Table] = []

        def combined() -> pa.Table:
            return (pa.concat_tables(held).group_by(["lang", "term"]).aggregate([("docs", "sum")])
                    .select(["lang", "term", "docs_sum"]).rename_columns(["lang", "term", "docs"]))

        for lang, batch in _by_language(batches):
            words = split_words(batch.column("text"), lower=True, kind=LETTERS)
            order, new_word, new_text = _grouped(words, np.arange(len(words)))
            first = np.flatnonzero(new_word)
            held.append(pa.table({"lang": pa.array([lang] * len(first), pa.string()), "term": words.spelled(order[first]),
                                  "docs": np.add.reduceat(new_text, first, dtype=np.int64) if len(first) else first}))
            if sum(map(len, held)) >= COMBINE:
                held = [combined()]
                if len(held[0]) >= COMBINE // 2:
                    yield from held.pop().to_batches()
        if held:
            yield from combined().to_batches()

    return (docs.select("lang", "text").mapInArrow(task, "lang string, term string, docs long")
            .groupBy("lang", "term").agg(F.sum("docs").alias("docs")))


def term_counts(docs: DataFrame, terms: Vocabulary) -> DataFrame:
    """Per ``lang``, ``source`` and ``term`` (its ordinal): how often it occurs. ``terms`` holds language, NUL, term."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers: dict[tuple[str, str], int] = {}
        held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []  # number of language and source, term, uses

        def combined() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            group, term, uses = (np.concatenate(x) for x in zip(*held))
            order = np.lexsort((term, group))
            group, term = group[order], term[order]
            first = np.flatnonzero(np.append(True, (group[1:] != group[:-1]) | (term[1:] != term[:-1]))[:len(term)])
            return group[first], term[first], np.add.reduceat(uses[order], first) if len(first) else first

        def rows(group: np.ndarray, term: np.ndarray, uses: np.ndarray) -> pa.RecordBatch:
            lang, source = (pa.array(x, pa.string()) for x in zip(*numbers))
            return pa.RecordBatch.from_arrays([lang.take(pa.array(group)), source.take(pa.array(group)), pa.array(term),
                                               pa.array(uses)], ["lang", "source", "term", "n"])

        for lang, batch in _by_language(batches):
            words = split_words(batch.column("text"), lower=True, kind=LETTERS)
            group = np.array([numbers.setdefault((lang, s), len(numbers)) for s in batch.column("source").to_pylist()])
            order, new_word, new_group = _grouped(words, group)
            prefix = lang.encode() + b"\0"
            ordinal = terms.find([prefix + t for t in words.spelled(order[new_word]).cast(pa.binary()).to_pylist()])
            first = np.flatnonzero(new_group)
            term = ordinal[np.cumsum(new_word)[first] - 1]
            kept = term >= 0
            held.append((group[words.owner()[order[first]]][kept], term[kept], np.diff(np.append(first, len(order)))[kept]))
            if sum(len(t) for _, t, _ in held) >= COMBINE:
                held = [combined()]
                if len(held[0][1]) >= COMBINE // 2:
                    yield rows(*held.pop())
        if held:
            yield rows(*combined())

    return (docs.select("lang", "source", "text").mapInArrow(task, "lang string, source string, term long, n long")
            .groupBy("lang", "source", "term").agg(F.sum("n").alias("n")))


def _share(n: str, total: str):
    """One more than the billionths that ``n`` and one are of ``total``, in decimals that hold any product."""
    return F.expr(f"1 + CAST({WHOLE} AS decimal(10,0)) * CAST({n} + 1 AS decimal(20,0)) DIV CAST({total} AS decimal(20,0))")


def audit(docs: DataFrame, min_docs: int = 3, top: int = 200) -> DataFrame:
    """Compare each source with the others of its language, and with the language as a whole.

    A ``pair`` row tells how far a source's shares of all kept terms are from
    those of another source (``item``), in sum. A ``term`` row is one of the
    ``top`` terms that a source uses and that diverge most from the
    language, upwards. ``rank`` counts from 1 per source and part, by falling
    ``value``, then by ``item`` in UTF-8 order. Null texts, languages and sources
    count as empty ones. Every source that occurs is compared, also one
    without terms; a language without kept terms has pairs of value 0. A source
    alone in its language has no pairs.

    The list of sources goes to all tasks. It is far shorter than the result, which
    has a row for every two of them.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    kept = saved(document_frequencies(docs).where(F.col("docs") >= min_docs).select("lang", "term"), "kept-terms")
    sizes = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"))
    terms = vocabulary(kept.select(F.concat("lang", F.lit("\0"), "term").alias("term")), kept.count())
    counts = saved(term_counts(docs, terms), "term-counts")

    total = F.coalesce("n", F.lit(0)) + F.col("terms")
    found = counts.groupBy("lang", "source").agg(F.sum("n").alias("n"))
    groups = (docs.select("lang", "source").distinct().join(found, ["lang", "source"], "left")
              .join(sizes, "lang", "left").withColumn("terms", F.coalesce("terms", F.lit(0)))
              .select("lang", "source", "terms", total.alias("total"),
                      F.sum(total - F.col("terms")).over(Window.partitionBy("lang")).alias("lang_n"))
              .withColumn("lang_total", F.col("lang_n") + F.col("terms")))
    groups = saved(groups, "sources")
    shares = (counts.withColumn("lang_uses", F.sum("n").over(Window.partitionBy("lang", "term")))
              .join(small_side(groups), ["lang", "source"])
              .select("lang", "source", "term", _share("n", "total").alias("p"),
                      _share("lang_uses", "lang_total").alias("q")))

    best = Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "term")
    risen = (shares.where("p > q").withColumn("value", F.expr("(p - q) * (p - q) DIV q"))
             .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top))

    def spelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            items = [terms.spell(t).rpartition(b"\0")[2].decode() for t in batch.column("term").to_pylist()]
            yield batch.set_column(batch.schema.get_field_index("term"), "item", pa.array(items, pa.string()))

    risen = risen.select("lang", "source", F.lit("term").alias("part"), "term", "value", "rank").mapInArrow(
        spelled, "lang string, source string, part string, item string, value long, rank int")

    other = groups.select("lang", F.col("source").alias("item"))
    pairs = (groups.select("lang", "source").join(other, "lang").where("source != item")
             .join(_pair_sums(shares, groups), ["lang", "source", "item"], "left"))
    apart = Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item")
    pairs = (pairs.withColumn("value", F.coalesce("value", F.lit(0).cast("long")))
             .select("lang", "source", F.lit("pair").alias("part"), "item", "value", F.row_number().over(apart).alias("rank")))
    return pairs.unionByName(risen)


def _pair_sums(shares: DataFrame, groups: DataFrame) -> DataFrame:
    """Per ``lang``, ``source`` and other source ``item``: the divergence summed over all kept terms.

    Terms are compared in blocks of neighbouring ordinals, all sources of a
    block at once; each block gives one sum for every two sources.
    """
    unused: dict[str, dict[str, int]] = {}
    for g in groups.where("terms > 0").select("lang", "source", _share("0", "total").alias("p")).orderBy("source").collect():
        unused.setdefault(g["lang"], {})[g["source"]] = g["p"]
    if not unused:
        return shares.select("lang", "source", F.col("source").alias("item"), F.col("p").alias("value")).limit(0)
    sources = shares.sparkSession.sparkContext.broadcast(unused)
    size = max(1, CELLS // max(map(len, unused.values())))

    def compare(key: tuple, rows: pa.Table) -> pa.Table:
        lang = key[0].as_py()
        names = list(sources.value[lang])
        number = {s: k for k, s in enumerate(names)}
        _, row = np.unique(rows.column("term").to_numpy(), return_inverse=True)
        p = np.tile(np.array(list(sources.value[lang].values()), dtype=np.int64), (row.max() + 1, 1))
        p[row, [number[s] for s in rows.column("source").to_pylist()]] = rows.column("p").to_numpy()
        value = np.concatenate([((p[:, [k]] - p) ** 2 // p).sum(axis=0) for k in range(len(names))])
        n = len(names)
        return pa.table({"lang": pa.array([lang] * n * n, pa.string()), "source": [s for s in names for _ in names],
                         "item": names * n, "value": value})

    block = F.floor(F.col("term") / size).alias("block")
    return (shares.select("lang", "source", "term", "p", block).groupBy("lang", "block")
            .applyInArrow(compare, "lang string, source string, item string, value long")
            .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))
