"""Toxicity scores from character n-grams scaled by naive Bayes log-count ratios.

A text's features are the n-grams it contains, however often. Each is scaled by
the log ratio of its smoothed frequency in toxic and in other texts, and a
logistic regression weighs them. Only the text is used.

A-Z are read as a-z. A null or empty text has no n-gram and gets the score that
the model gives to that.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobscope.llm.linear import fit_logistic, logit, sigmoid
from jobscope.llm.samples import labelled_sample
from jobscope.llm.words import slices, text_bytes
from jobscope.session import ship_package

#: Labelled documents that the classifier is fitted on at most.
SAMPLE = 10_000
#: N-grams that the classifier uses: those that tell the labels apart best.
FEATURES = 1024
SIZES = (5, 7)
_BUCKETS = 1 << 20
_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[65:91] += np.uint64(32)


def _grams(column: pa.Array, wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (text, n-gram bucket) pairs of a slice, if ``wanted`` only those it numbers."""
    data, offsets = text_bytes(column)
    data = _LOWER[data]
    found = []
    for size in SIZES:
        n = len(data) - size + 1
        if n <= 0:
            continue
        packed = np.full(n, size, dtype=np.uint64)
        for k in range(size):
            packed = (packed << np.uint64(8)) | data[k:k + n]
        bucket = ((packed * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(44)).astype(np.int64)
        at = np.arange(n) if wanted is None else np.flatnonzero(wanted[bucket] >= 0)
        text = np.searchsorted(offsets, at, side="right") - 1
        inside = at + size <= offsets[text + 1]
        gram = bucket[at[inside]] if wanted is None else wanted[bucket[at[inside]]]
        found.append(text[inside] * _BUCKETS + gram)
    pairs = np.unique(np.concatenate(found)) if found else np.zeros(0, dtype=np.int64)
    return pairs // _BUCKETS, pairs % _BUCKETS


@dataclass
class Classifier:
    """``wanted``: number of each n-gram bucket among the features, or -1."""

    wanted: np.ndarray
    weights: np.ndarray

    def features(self, column: pa.Array, count: int) -> np.ndarray:
        x = np.zeros((len(column), count), dtype=np.float32)
        x[_grams(column, self.wanted)] = 1
        return x

    def score(self, column: pa.Array) -> np.ndarray:
        text, gram = _grams(column, self.wanted)
        return sigmoid(np.bincount(text, self.weights[gram], len(column)) + self.weights[-1])


def _counts(sample: DataFrame) -> DataFrame:
    """In how many toxic and other texts does each n-gram bucket occur?"""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros((2, _BUCKETS), dtype=np.int64)
        for batch in slices(batches):
            text, gram = _grams(batch.column("text"))
            toxic = batch.column("label").to_numpy()[text] == 1
            seen += [np.bincount(gram[~toxic], minlength=_BUCKETS), np.bincount(gram[toxic], minlength=_BUCKETS)]
        gram = np.flatnonzero(seen.sum(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (gram, *seen[:, gram])], ["gram", "other", "toxic"])

    return (sample.select("text", "label").mapInArrow(task, "gram long, other long, toxic long")
            .groupBy("gram").agg(F.sum("other").alias("other"), F.sum("toxic").alias("toxic")))


def fit(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Classifier:
    """Learn from at most ``sample`` rows of ``labels`` (doc_id, toxic) and their texts.

    Without labels of both kinds, every text gets about the share of toxic labels.
    """
    ship_package(docs.sparkSession)
    rows = labelled_sample(docs.select("doc_id", "text"), labels, "toxic", sample)
    sizes = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    n, p = max(1, sum(sizes.values()) - sizes.get(1, 0)), max(1, sizes.get(1, 0))
    share = (F.col("toxic") + F.col("other")) / (n + p)
    apart = F.pow(F.col("toxic") / p - F.col("other") / n, 2) / (share * (1 - share) + 1 / (n + p))
    best = (_counts(rows).where("toxic + other >= 3").orderBy(apart.desc(), "gram").limit(FEATURES)
            .toPandas().sort_values("gram"))
    ratio = (np.log((best["toxic"] + 1.0) / (p + 2.0)) - np.log((best["other"] + 1.0) / (n + 2.0))).to_numpy()
    wanted = np.full(_BUCKETS, -1, dtype=np.int64)
    wanted[best["gram"]] = np.arange(len(best))
    model = Classifier(wanted, np.zeros(len(best) + 1))

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            bits = np.packbits(model.features(batch.column("text"), len(ratio)).astype(bool), axis=1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("label"), pa.array([b.tobytes() for b in bits], pa.binary())], ["label", "bits"])

    held = rows.select("text", "label").mapInArrow(task, "label int, bits binary").toPandas()
    bits = np.frombuffer(b"".join(held["bits"]), dtype=np.uint8).reshape(len(held), (len(ratio) + 7) // 8)
    x = np.unpackbits(bits, axis=1)[:, :len(ratio)] * ratio if len(held) else np.zeros((0, len(ratio)))
    beta = fit_logistic(x, (held["label"] == 1).to_numpy(dtype=float))
    model.weights = np.append(beta[:-1] * ratio, beta[-1])
    return model


def score(docs: DataFrame, model: Classifier, keep: list[str], threshold: float = 0.3) -> DataFrame:
    """Score the column ``text`` of every row: ``score`` from 0 to 1, ``predicted`` 1 from ``threshold`` on."""
    ship_package(docs.sparkSession)
    schema = docs.select(*keep).schema.add("score", "double")
    held = docs.sparkSession.sparkContext.broadcast(model)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "_text"):
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in keep), pa.array(held.value.score(batch.column("_text")))], schema.names)

    return (docs.select(*keep, F.col("text").alias("_text")).mapInArrow(task, schema)
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))
