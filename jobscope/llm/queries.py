"""Each job of this package over the tables of one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobscope.llm import (credentials, decontamination, divergence, language_model, mixing, near_duplicates,
                          neighbours, quality, repeated_text, toxicity, url_rules)
from jobscope.llm.tables import saved


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def score_text(spark: SparkSession, folder: str) -> DataFrame:
    """How likely is each document under a language model of the others?"""
    return language_model.score_documents(_table(spark, folder, "documents"))


def find_benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold passages of benchmark items, and of which?"""
    return decontamination.contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are near-duplicates of one another?"""
    return near_duplicates.near_duplicate_groups(_table(spark, folder, "documents"))


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the passages that earlier ones have?"""
    return repeated_text.remove_repeats(_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document goes into a mix of the sources by weight?"""
    sized = saved(_table(spark, folder, "documents").select(
        "doc_id", "source", mixing.word_count(F.col("text")).alias("size")), "sizes")
    return mixing.schedule(sized, F.col("size")).select(
        "doc_id", "size", "source_size", "target", "taken", "virtual_finish")


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """How good is each document, judged by its text and by what came with it?"""
    docs = _table(spark, folder, "documents")
    scored = quality.score(docs, quality.fit(docs, _table(spark, folder, "labels")))
    return scored.select("doc_id", "quality_score", (F.col("quality_score") >= 0.5).alias("kept"))


def find_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Which secrets does each document hold, and where?"""
    return credentials.secret_report(_table(spark, folder, "documents"))


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How likely is each document toxic, learned from labels that leave a fixed part out?"""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    aside = language_model.held_out(F.col("doc_id"), parts=4)
    model = toxicity.fit(docs, labels.where(~aside))
    return toxicity.score(docs.withColumn("held_out", aside), model, ["doc_id", "held_out"])


def find_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Which vectors are nearest to every fiftieth one?"""
    return neighbours.nearest(_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


#: Verdict, host and beginning of the path.
PAGE_RULES = [("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"),
              ("allow", "com", "/fr/"), ("block", "com", "/de/")]


def judge_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages do the rules on hosts and paths allow?"""
    pages = _table(spark, folder, "pages").select("page_id", "url")
    return url_rules.judge(pages, url_rules.rule_table(spark, PAGE_RULES)).select(
        "page_id", "host", "path", "rule", "verdict")


def audit_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How does the vocabulary of each source differ from the others of its language?"""
    return divergence.audit(_table(spark, folder, "documents"))
