"""Attribute readings to jobs as they arrive.

Readings arrive as a stream (new Parquet files in a landing folder, or any
streaming source with the reading columns); the monitored job allocations
are a static table. Each micro-batch is joined to the allocations with the
same bucketed interval join as the batch job, so the stream's final output
equals the batch attribution.

Both queries keep their progress in a checkpoint folder: a query stopped
after any batch and started again resumes where it stopped, without losing
or repeating rows. Nothing is dropped for lateness: a reading taken hours
before it arrives is attributed like any other, because the allocations are
static and no watermark is set.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from jobscope.operators.attribution import attribute_samples
from jobscope.operators.readings import compute_readings
from jobscope.sources.tables import SENSOR_READINGS

SUMMARY_KEY = ["job_id", "node_id", "metric"]


def read_reading_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """A stream of the reading files that land in ``landing``, oldest first.

    Without ``files_per_batch`` a batch takes all files that have landed since the last one.
    """
    stream = spark.readStream.schema(SENSOR_READINGS)
    if files_per_batch is not None:
        stream = stream.option("maxFilesPerTrigger", files_per_batch)
    return stream.parquet(landing)


def attributed_stream(readings: DataFrame, allocations: DataFrame) -> DataFrame:
    """Stream-static interval join of compute readings to allocations."""
    return attribute_samples(compute_readings(readings), allocations)


def start_attribution(readings: DataFrame, allocations: DataFrame, sink: str, checkpoint: str,
                      available_now: bool = True) -> StreamingQuery:
    """Append attributed readings to the Parquet table ``sink``.

    The file sink records each batch's files in its own log next to the
    checkpoint's offsets, so a batch replayed after a restart is written once.
    """
    writer = (attributed_stream(readings, allocations).writeStream.format("parquet")
              .option("checkpointLocation", checkpoint).outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="10 seconds")
    return writer.start(sink)


def running_summary(readings: DataFrame, allocations: DataFrame) -> DataFrame:
    """Per job, node and metric: samples, valid, min, max and mean so far.

    A streaming aggregate: its state (counts, sums, extremes per key) lives in
    the checkpoint's state store, so a restart continues the totals instead of
    counting a batch twice.
    """
    return attributed_stream(readings, allocations).groupBy(*SUMMARY_KEY).agg(
        F.count(F.lit(1)).alias("samples"),
        F.count("value").alias("valid"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.avg("value").alias("mean_value"))


def latest_summary(spark: SparkSession, table: str) -> DataFrame | None:
    """The newest version of the summary table, or None before the first batch."""
    try:
        versions = spark.read.parquet(table)
    except AnalysisException:
        return None
    top = versions.agg(F.max("version").alias("version"))
    return versions.join(F.broadcast(top), "version").drop("version", "slot")


def upsert_summary(table: str):
    """A ``foreachBatch`` function that upserts a batch's updated rows.

    Version ``b`` of the table is version ``b - 1`` with the batch's keys
    replaced by their new totals. Versions take turns in two partitions, so the
    last two are kept and a batch never overwrites the one it builds on. A
    replayed batch rewrites the same version, so the upsert is idempotent.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        try:
            prev = spark.read.parquet(table).where(F.col("slot") == (batch_id - 1) % 2).drop("version", "slot")
        except AnalysisException:
            prev = None
        merged = batch if prev is None else prev.join(
            batch.select(*SUMMARY_KEY), SUMMARY_KEY, "left_anti").unionByName(batch)
        (merged.withColumn("version", F.lit(batch_id).cast("bigint")).withColumn("slot", F.lit(batch_id % 2))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("slot").parquet(table))
    return write


def start_summary(readings: DataFrame, allocations: DataFrame, table: str, checkpoint: str,
                  available_now: bool = True) -> StreamingQuery:
    """Keep the summary table up to date, one upserted version per batch."""
    writer = (running_summary(readings, allocations).writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint).foreachBatch(upsert_summary(table)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="10 seconds")
    return writer.start()


def run_to_end(query: StreamingQuery) -> None:
    """Wait until an available-now query has processed everything and stopped."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_paths(root: str) -> dict[str, str]:
    """Sink, summary table and checkpoint folders under one run folder."""
    return {name: os.path.join(root, name) for name in
            ("sink", "summary", "attribution_checkpoint", "summary_checkpoint")}
