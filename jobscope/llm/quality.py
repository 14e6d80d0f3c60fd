"""Quality scores by co-training two classifiers that see different sides of a document.

One classifier sees the text: which kinds of characters follow one another, how
long and how varied the words are. The other sees what came with the page: its
source, language and recorded length. In each round, both judge all documents that
nobody has labelled, and each learns from those of which the other is sure. That
happens in the tasks: what reaches the driver is how those documents' loss
slopes and bends, added up. At the end both are calibrated on labels kept aside, and a last small model
weighs their calibrated views, so a side that says little counts for little.

Null texts count as empty; null metadata is a value of its own.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobscope.llm.linear import as_others, fit_logistic, logit, loss_sums, sigmoid
from jobscope.llm.samples import labelled_sample
from jobscope.llm.words import slices, split_words, text_bytes
from jobscope.operators.common import small_side
from jobscope.session import ship_package

#: Labelled documents that the classifiers are fitted on at most.
SAMPLE = 6_000
ROUNDS = 3
#: How sure a classifier must be of a label that it hands on, and what that label then weighs. However many
#: are handed on, together they weigh no more than this share of the labelled documents.
SURE, WEIGHT = 0.98, 0.5
#: Tasks that add up what all others found.
_ADDERS = 16

_KINDS = ("\n", " \t\r", "aeiou", "bcdfghjklmnpqrstvwxyz", "AEIOU", "BCDFGHJKLMNPQRSTVWXYZ", "0123456789",
          ".", ",", "!?", "#", "%&", "$*", "|/\\<>{}[]=_~^@+")
_KIND = np.full(256, len(_KINDS), dtype=np.int64)
_KIND[128:] = len(_KINDS) + 1
for _k, _characters in enumerate(_KINDS):
    _KIND[list(_characters.encode())] = _k
_PAIRS = 16 * 16
_SLOTS = 64


def content_view(column: pa.Array) -> np.ndarray:
    """Shares of character-kind pairs, and the length, size and variety of words."""
    data, offsets = text_bytes(column)
    n = len(column)
    kinds = _KIND[data]
    text = np.repeat(np.arange(n), np.diff(offsets))
    pairs = (text[1:] * _PAIRS + kinds[:-1] * 16 + kinds[1:])[text[1:] == text[:-1]]
    shares = np.bincount(pairs, minlength=n * _PAIRS).reshape(n, _PAIRS) / np.maximum(np.diff(offsets), 1)[:, None]
    words = split_words(column, lower=True)
    owner, order = words.owner(), np.lexsort((words.hashes, words.owner()))
    hashes = words.hashes[order]
    new = np.ones(len(owner), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    counts = np.maximum(words.counts, 1)
    distinct = np.bincount(owner[new], minlength=n)
    return np.column_stack([np.sqrt(shares) * 4, np.log1p(words.counts) / 4, distinct / counts,
                            np.log1p(distinct) / 4, np.diff(offsets) / counts / 10]).astype(np.float32)


def metadata_view(batch: pa.RecordBatch) -> np.ndarray:
    """Hashed source and language, and the recorded length where the table has one."""
    view = np.zeros((batch.num_rows, 2 * _SLOTS + 2), dtype=np.float32)
    for k, name in enumerate(("source", "lang")):
        if name in batch.schema.names:
            slot = [zlib.crc32(repr(v).encode()) % _SLOTS for v in batch.column(name).to_pylist()]
            view[np.arange(batch.num_rows), np.array(slot, dtype=int) + k * _SLOTS] = 1
    if "n_chars" in batch.schema.names:
        length = batch.column("n_chars").cast(pa.float64())
        view[:, -2] = np.log1p(np.maximum(pc.fill_null(length, 0).to_numpy(zero_copy_only=False), 0)) / 8
        view[:, -1] = length.is_null().to_numpy(zero_copy_only=False)
    return view


@dataclass
class Classifier:
    """Weights of both views, their calibrations, and the weights of the two together."""

    views: list[np.ndarray]
    calibrations: list[np.ndarray]
    together: np.ndarray

    def score(self, views: list[np.ndarray]) -> np.ndarray:
        """Probability of good quality."""
        return sigmoid(logit(np.column_stack(_calibrated(views, self.views, self.calibrations)), self.together))


def _calibrated(views: list[np.ndarray], betas: list[np.ndarray], own: list[np.ndarray]) -> list[np.ndarray]:
    """What each side makes of its view, on a common scale of log odds."""
    return [logit(logit(x, beta)[:, None], calibration) for x, beta, calibration in zip(views, betas, own)]


def handed_on(views: list[np.ndarray], betas: list[np.ndarray], own: list[np.ndarray]) -> list[np.ndarray]:
    """For each side, the loss sums of the documents of which the other side is sure."""
    sums = []
    for k, said in enumerate(map(sigmoid, _calibrated(views, betas, own)[::-1])):
        sure = np.abs(said - 0.5) >= SURE - 0.5
        sums.append(loss_sums(views[k][sure], (said[sure] > 0.5) * 1.0, betas[k]))
    return sums


def _learned_from(pool: DataFrame, betas: list[np.ndarray], own: list[np.ndarray]) -> list[np.ndarray]:
    """The sums of :func:`handed_on` over all rows of ``pool``."""
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = [np.zeros(1 + len(b) + len(b) * (len(b) + 1) // 2) for b in betas]
        for batch in slices(batches):
            views = [content_view(batch.column("text")), metadata_view(batch)]
            total = [a + b for a, b in zip(total, handed_on(views, betas, own))]
        yield from rows(total, TaskContext.get().partitionId())

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for sums in zip(*(batch.column(c) for c in ("content", "metadata"))):
                found = [x.values.to_numpy() for x in sums]
                total = found if total is None else [a + b for a, b in zip(total, found)]
        if total is not None:
            yield from rows(total, 0)

    def rows(total: list[np.ndarray], part: int) -> Iterator[pa.RecordBatch]:
        yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), *(pa.array([x]) for x in total)],
                                         ["part", "content", "metadata"])

    kind = "part int, content array<double>, metadata array<double>"
    found = pool.mapInArrow(judge, kind).repartition(_ADDERS, "part").mapInArrow(add, kind).toPandas()
    return [np.sum(np.stack(found[c]), axis=0) if len(found) else np.zeros(1 + len(b) + len(b) * (len(b) + 1) // 2)
            for c, b in zip(("content", "metadata"), betas)]


_VIEWS = "label int, aside boolean, content array<float>, metadata array<float>"


def _views(rows: DataFrame) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Labels, which rows are kept aside, and both views of a bounded sample, on the driver."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield pa.RecordBatch.from_arrays(
                [batch.column("label"), batch.column("aside"),
                 *(pa.array(list(v), pa.list_(pa.float32()))
                   for v in (content_view(batch.column("text")), metadata_view(batch)))],
                ["label", "aside", "content", "metadata"])

    held = rows.mapInArrow(task, _VIEWS).toPandas()
    widths = _PAIRS + 4, 2 * _SLOTS + 2
    return held["label"].to_numpy(), held["aside"].to_numpy(dtype=bool), [
        np.stack(held[c]) if len(held) else np.zeros((0, w)) for c, w in zip(("content", "metadata"), widths)]


def fit(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE, rounds: int = ROUNDS) -> Classifier:
    """Learn from up to ``sample`` of the ``labels`` (doc_id, quality), and from all documents without one.

    A quarter of the labelled documents, chosen by a hash of ``doc_id``, is kept
    aside to calibrate. Without any label, every document scores one half.
    """
    ship_package(docs.sparkSession)
    seen = [c for c in ("doc_id", "text", "source", "lang", "n_chars") if c in docs.columns]
    known = labelled_sample(docs.select(*seen), labels, "quality", sample)
    label, aside, views = _views(known.withColumn("aside", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(4)) == 3))
    label = (label == 1).astype(float)
    named = small_side(labels.select(F.col("doc_id").alias("_labelled")).distinct())
    pool = docs.select(*seen).join(named, F.col("doc_id") == F.col("_labelled"), "left_anti")

    betas = [fit_logistic(x[~aside], label[~aside]) for x in views]
    for done in range(rounds + 1):
        own = [fit_logistic(logit(x[aside], beta)[:, None], label[aside]) for x, beta in zip(views, betas)]
        if done == rounds or not len(label):
            break
        sums = _learned_from(pool, betas, own)
        weights = [WEIGHT * min(1.0, (~aside).sum() / max(s[0], 1)) for s in sums]
        betas = [fit_logistic(x[~aside], label[~aside], others=as_others(s, beta, w))
                 for x, s, beta, w in zip(views, sums, betas, weights)]
    sides = np.column_stack(_calibrated([x[aside] for x in views], betas, own))
    return Classifier(betas, own, fit_logistic(sides, label[aside]))


def score(docs: DataFrame, model: Classifier) -> DataFrame:
    """Add ``quality_score``, the probability of good quality, to every row."""
    ship_package(docs.sparkSession)
    rest = docs.drop("quality_score")
    schema = rest.select("*").schema.add("quality_score", "double")

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            scores = model.score([content_view(batch.column("text")), metadata_view(batch)])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], schema.names)

    return rest.mapInArrow(task, schema)


def keep_good(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The documents, all columns as given, whose score reaches ``threshold``."""
    kept = "quality_score" in docs.columns
    held = docs.withColumnRenamed("quality_score", "_given") if kept else docs
    good = score(held, fit(docs, labels)).where(F.col("quality_score") >= threshold).drop("quality_score")
    return (good.withColumnRenamed("_given", "quality_score") if kept else good).select(*docs.columns)
