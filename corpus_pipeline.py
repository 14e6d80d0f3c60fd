"""From raw documents to a training mix, in five stages.

Each stage takes what the one before kept, is written as Parquet and read again,
and returns the columns of ``documents``; the last adds what the mix takes of
each document.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobscope.llm import credentials, decontamination, mixing, near_duplicates, quality
from jobscope.llm.tables import saved


def drop_poor(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that the quality classifier rejects."""
    return quality.keep_good(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_duplicates.keep_one_of_each(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that hold passages of the benchmark."""
    return decontamination.clean(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets in the texts."""
    return credentials.redact(docs)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Sort the documents into a mix of their sources and leave out those that it has no room for."""
    return mixing.schedule(docs, mixing.word_count(F.col("text"))).where("taken > 0")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", drop_poor),
    ("near duplicates", drop_copies),
    ("benchmark passages", drop_contaminated),
    ("secrets", redact_secrets),
    ("mix", mix),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
