"""The input tables and their declared schemas.

Every input is read with a declared schema so that a changed file fails the
read instead of silently changing column types downstream.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SENSOR_READINGS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("metric", T.StringType()),
    T.StructField("epoch_ms", T.LongType()),
    T.StructField("node", T.StringType()),
    T.StructField("cmp", T.StringType()),
    T.StructField("occ", T.StringType()),
    T.StructField("id", T.StringType()),
    T.StructField("rate", T.StringType()),
    T.StructField("value", T.StringType()),
])

JOB_RECORDS = T.StructType([
    T.StructField("job_id", T.LongType()),
    T.StructField("user_name", T.StringType()),
    T.StructField("job_name", T.StringType()),
    T.StructField("partition", T.StringType()),
    T.StructField("nodes", T.StringType()),
    T.StructField("num_nodes", T.IntegerType()),
    T.StructField("num_cpus", T.IntegerType()),
    T.StructField("submit_time", T.TimestampNTZType()),
    T.StructField("start_time", T.TimestampNTZType()),
    T.StructField("end_time", T.TimestampNTZType()),
    T.StructField("state", T.StringType()),
    T.StructField("exit_code", T.IntegerType()),
    T.StructField("snapshot_day", T.DateType()),
])

SENSOR_CATALOG = T.StructType([
    T.StructField("metric", T.StringType()),
    T.StructField("node_pos", T.IntegerType()),
    T.StructField("entry", T.StringType()),
])

_LINES = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

LABELLED_SEQUENCES = T.StructType([
    T.StructField("row_no", T.LongType()),
    T.StructField("label", T.IntegerType()),
    T.StructField("timeseries", T.StringType()),
])

SERIES_SCORES = T.StructType([
    T.StructField("score_id", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("seq_id", T.LongType()),
    T.StructField("origin", T.StringType()),
    T.StructField("label", T.IntegerType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("scored_at", T.TimestampType()),
])

SCHEMAS = {
    "sensor_readings": SENSOR_READINGS,
    "job_records": JOB_RECORDS,
    "sensor_catalog": SENSOR_CATALOG,
    "job_log": _LINES,
    "labelled_sequences": LABELLED_SEQUENCES,
    "sequence_lines": _LINES,
    "history_lines": _LINES,
    "series_scores": SERIES_SCORES,
}


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` (``<folder>/<name>.parquet``)."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(folder, name))


class Tables:
    """Lazy access to the tables of one folder: ``Tables(spark, folder).sensor_readings``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.folder, name)


def read_sequences_csv(spark: SparkSession, path: str, sep: str = "|") -> DataFrame:
    """Labelled sequences stored as delimited text with a header: a ``label``
    column and a ``timeseries`` column holding the JSON matrix.

    ``row_no`` is a hash of the row's content and, for repeated rows, of their
    number, so it stays the same however the files are split."""
    df = (spark.read.option("header", True).option("sep", sep).option("quote", "\u0000")
          .schema("label string, timeseries string").csv(path))
    counted = df.groupBy("label", "timeseries").agg(F.count(F.lit(1)).alias("_n"))
    rows = counted.select("*", F.explode(F.sequence(F.lit(1), "_n")).alias("_copy"))
    return rows.select(F.xxhash64("label", "timeseries", "_copy").alias("row_no"),
                       F.trim("label").try_cast("int").alias("label"), "timeseries")


def write_sequences_csv(seqs: DataFrame, path: str, sep: str = "|") -> None:
    """Write ``label`` and ``points`` as delimited text with a header, the
    matrix as JSON."""
    (seqs.select(F.col("label").cast("string").alias("label"), F.to_json("points").alias("timeseries"))
     .write.mode("overwrite").option("header", True).option("sep", sep).option("quote", "\u0000")
     .csv(path))
