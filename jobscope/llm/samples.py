"""Bounded, reproducible samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, bound: int) -> DataFrame:
    """The documents of up to ``bound`` labelled rows, with the added column ``label``.

    The rows are those with the smallest hashes of ``doc_id``, so reruns agree.
    They are few enough to be sent to every task, so no text is shuffled.
    """
    chosen = (labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
              .select("doc_id", F.col(label).cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(bound))
    return docs.join(F.broadcast(chosen), "doc_id")
