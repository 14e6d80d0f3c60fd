"""Attributing readings to the jobs that ran when they were taken.

The interval join matches a reading to every allocation on its node with
``start_ts <= ts < end_ts``. Joining on the node alone would pair each reading
with every job its node ever ran. Instead each allocation is copied into the
fixed time buckets it touches and the join key is ``(node, bucket)``; the
range test is a residual filter. A reading lies in exactly one bucket, so no
match repeats, and admitted jobs are shorter than 8 hours, so an allocation
has at most ``8 h / bucket + 1`` copies.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobscope.functions.values import parse_value
from jobscope.functions.timeutil import millis_to_ts
from jobscope.operators.common import BROADCAST_BYTES, small_side

#: Width of the time buckets of the interval join.
BUCKET_MS = 3600 * 1000

#: Intervals that start within the same window of this width are gathered together.
WINDOW_MS = 8 * 3600 * 1000

#: About how many joined rows a task of :func:`gathered_join` holds, so that it sorts and groups them in memory.
TASK_ROWS = 1_000_000


def bucketed_intervals(intervals: DataFrame, start: str = "start_ts", end: str = "end_ts",
                       bucket_ms: int = BUCKET_MS) -> DataFrame:
    """One copy of each interval per time bucket it overlaps (``_bucket``)."""
    lo = F.floor(F.unix_millis(start) / F.lit(bucket_ms))
    hi = F.floor((F.unix_millis(end) - 1) / F.lit(bucket_ms))
    return (intervals.where(F.col(end) > F.col(start))
            .withColumn("_bucket", F.explode(F.sequence(lo, hi))))


def interval_join(events: DataFrame, intervals: DataFrame, keys: list[str], ts: str = "ts",
                  start: str = "start_ts", end: str = "end_ts", bucket_ms: int = BUCKET_MS,
                  broadcast_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Inner join of events to intervals on ``keys`` and ``start <= ts < end``.

    ``intervals`` should carry only the key columns, its bounds and payload;
    the bounds stay in the output. The interval side is broadcast only when
    it takes at most ``broadcast_bytes``; otherwise both sides
    shuffle on ``(keys, bucket)`` and adaptive execution splits skewed buckets.
    """
    iv = small_side(bucketed_intervals(intervals, start, end, bucket_ms), broadcast_bytes)
    ev = events.withColumn("_bucket", F.floor(F.unix_millis(ts) / F.lit(bucket_ms)))
    cond = [ev[k] == iv[k] for k in keys] + [ev["_bucket"] == iv["_bucket"],
                                             ev[ts] >= iv[start], ev[ts] < iv[end]]
    payload = [iv[c] for c in iv.columns if c not in keys and c != "_bucket"]
    return ev.join(iv, cond, "inner").select(*[ev[c] for c in ev.columns if c != "_bucket"],
                                             *payload)


def gathered_join(events: DataFrame, intervals: DataFrame, keys: list[str], by: list[str] | None = None,
                  ts: str = "ts", start: str = "start_ts", end: str = "end_ts", bucket_ms: int = BUCKET_MS,
                  window_ms: int = WINDOW_MS) -> DataFrame:
    """The rows of :func:`interval_join`, all those of an interval in one partition, with its ``window``.

    Where many intervals overlap, the joined rows are many times the events. So
    the events are shuffled instead, before the join: to each window in which an
    interval that holds them may have started. Grouping the result by
    ``keys``, ``window`` and more columns moves no row again. With ``by``, more
    columns of the events, only rows that agree in these stay together, in ranges of
    ``by``, ``keys`` and ``window``. There are as many partitions as the joined rows
    need, which are counted first: the events alone say little about their number.
    """
    same = [*keys, "_bucket", "window"]
    iv = bucketed_intervals(intervals, start, end, bucket_ms).withColumn("window", F.floor(F.unix_millis(start) / F.lit(window_ms)))
    windows = small_side(iv.select(*same).distinct())
    bucketed = events.withColumn("_bucket", F.floor(F.unix_millis(ts) / F.lit(bucket_ms)))
    running = small_side(iv.groupBy(*keys, "_bucket").agg(F.count(F.lit(1)).alias("_running")))
    held = (bucketed.groupBy(*keys, "_bucket").agg(F.count(F.lit(1)).alias("_n")).join(running, [*keys, "_bucket"])
            .agg(F.sum(F.col("_n") * F.col("_running"))).first()[0] or 0)
    parts = 1 + held // TASK_ROWS
    sent = bucketed.join(windows, [*keys, "_bucket"])
    ev = sent.repartitionByRange(parts, *by, *keys, "window") if by else sent.repartition(parts, *keys, "window")
    payload = [c for c in iv.columns if c not in same]
    iv = small_side(iv.select(*payload, *[F.col(c).alias(f"_of_{c}") for c in same]))
    holds = reduce(and_, [F.col(c) == F.col(f"_of_{c}") for c in same], (F.col(ts) >= F.col(start)) & (F.col(ts) < F.col(end)))
    return ev.join(iv, holds).select(*events.columns, "window", *payload)


def attribute_samples(compute: DataFrame, allocations: DataFrame,
                      bucket_ms: int = BUCKET_MS) -> DataFrame:
    """Compute readings (``compute_readings``) joined to monitored allocations.

    One row per reading and allocation running on its node at its instant;
    overlapping jobs each get the reading, and repeated readings each appear.
    """
    iv = allocations.select("job_id", "node_id", "start_ts", "end_ts")
    joined = interval_join(compute, iv, ["node_id"], "ts", bucket_ms=bucket_ms)
    return joined.select("seq", "job_id", "node_id", "metric", "cmp", "occ", "id", "rate", "ts",
                         "value")


def job_sensor_summary(attributed: DataFrame) -> DataFrame:
    """Count, valid count, min, max and mean per job, node and metric.

    A partial aggregate: each task combines its rows per key before the
    shuffle, so a hot job or node costs one row per task, not all its readings.
    """
    return attributed.groupBy("job_id", "node_id", "metric").agg(
        F.count(F.lit(1)).alias("samples"),
        F.count("value").alias("valid"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.avg("value").alias("mean_value"),
    )


def job_sensor_hourly(compute: DataFrame, allocations: DataFrame,
                      bucket_ms: int = BUCKET_MS) -> DataFrame:
    """Per job, node, metric and hour of the run (``run_hour``, from 0 at the
    job's start): count, valid count, min, max and mean, to see where in a
    job's life a sensor changed. A partial aggregate, like the job summary."""
    iv = allocations.select("job_id", "node_id", "start_ts", "end_ts")
    joined = interval_join(compute, iv, ["node_id"], "ts", bucket_ms=bucket_ms)
    hour = F.floor((F.unix_micros("ts") - F.unix_micros("start_ts")) / F.lit(3_600_000_000)).cast("int")
    return joined.groupBy("job_id", "node_id", "metric", hour.alias("run_hour")).agg(
        F.count(F.lit(1)).alias("samples"),
        F.count("value").alias("valid"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.avg("value").alias("mean_value"),
    )


def packed_values(compute: DataFrame, allocations: DataFrame, bucket_ms: int = BUCKET_MS) -> DataFrame:
    """The values of :func:`attribute_samples` that are not NULL, as rows ``job_id, metric, values``.

    Readings are packed by node, metric and time bucket first, and the packs are
    joined to the allocations. So a reading that many jobs share is sorted and
    looked up once, and takes 8 bytes for each of them.
    """
    iv = small_side(bucketed_intervals(allocations.select("job_id", "node_id", "start_ts", "end_ts"), bucket_ms=bucket_ms))
    places = small_side(iv.select("node_id", "_bucket").distinct())
    valid = compute.where(F.col("value").isNotNull()).withColumn("_bucket", F.floor(F.unix_millis("ts") / F.lit(bucket_ms)))
    packs = (valid.join(places, ["node_id", "_bucket"], "left_semi").groupBy("node_id", "metric", "_bucket")
             .agg(F.collect_list(F.struct("ts", "value")).alias("points")))
    during = F.filter("points", lambda p: (p["ts"] >= F.col("start_ts")) & (p["ts"] < F.col("end_ts")))
    return (packs.join(iv, ["node_id", "_bucket"]).select("job_id", "metric", F.transform(during, lambda p: p["value"]).alias("values"))
            .where(F.size("values") > 0))


def reading_quantiles(packed: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile per job and metric of :func:`packed_values`.

    ``percentile_approx`` keeps a quantile sketch per group, whose rank error is
    at most ``n / accuracy``. A sketch of few values is larger than these, so the
    packed values are shuffled, not the sketches.
    """
    valid = packed.repartition("job_id", "metric").select("job_id", "metric", F.explode("values").alias("value"))
    return valid.groupBy("job_id", "metric").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("value", [0.5, 0.95], accuracy).alias("_q"),
    ).select("job_id", "metric", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"))


def device_place(node: str) -> tuple[Column, Column, Column]:
    """Kind, node group and side of the shared device that column ``node`` names; the kind of others is empty.

    ``asetek-r`` serves node group r; ``liteon-k`` serves group (k + 1) div 2,
    side A when k is odd and B when even. Node ids of group r are
    ``(r - 1) * 15 + 1 .. r * 15``.
    """
    kind = F.regexp_extract(node, r"^(asetek|liteon)-([0-9]+)$", 1)
    num = F.regexp_extract(node, r"^(asetek|liteon)-([0-9]+)$", 2).cast("bigint")
    group = F.when(kind == "asetek", num).otherwise(F.floor((num + 1) / 2))
    side = F.when(kind == "liteon", F.when(F.pmod(num, F.lit(2)) == 1, F.lit("A")).otherwise(F.lit("B")))
    return kind, group.cast("bigint"), side


def device_readings(readings: DataFrame) -> DataFrame:
    """Readings of shared devices (``asetek-r``, ``liteon-k``) with group and side."""
    kind, group, side = device_place("node")
    return (readings.where(kind != "")
            .select("seq", F.col("node").alias("device"), group.alias("group"),
                    side.alias("side"), "metric", millis_to_ts("epoch_ms").alias("ts"),
                    parse_value("value").alias("value")))


def attach_shared_devices(readings: DataFrame, catalog_rows: DataFrame, group_size: int = 15) -> DataFrame:
    """Fan each device reading out to the nodes its device serves.

    Served nodes are those in the device's group with a catalog row for the
    reading's metric. The node list is small (metrics x nodes) and is joined on
    ``(metric, group)``, so each reading meets at most ``group_size`` nodes.
    """
    nodes = (catalog_rows.select("metric", F.col("node_id").cast("bigint").alias("node_id"))
             .distinct()
             .withColumn("group", F.floor((F.col("node_id") - 1) / F.lit(group_size)) + 1))
    dev = device_readings(readings)
    return (dev.join(small_side(nodes), ["metric", "group"], "inner")
            .select("seq", "node_id", "device", "side", "metric", "ts", "value"))
