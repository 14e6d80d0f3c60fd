"""The energy that jobs' nodes used, from power readings at irregular times.

A node's power is the straight line from each reading to the next, and stays at
the last value after the last one. Spans of jobs are cut at full hours, and so is
the time line of readings; a node's hour also gets the nearest readings outside
it, looked up in a small table of each hour's first and last reading. So every
node and hour is integrated on its own, exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobscope.functions.values import parse_value
from jobscope.operators.attribution import BUCKET_MS, bucketed_intervals

_HOUR_US = 3_600_000_000


def power_points(power: DataFrame) -> DataFrame:
    """Readings of ``node_id, epoch_ms, seq, value`` as points ``node_id, t`` (microseconds) ``, v``.

    Of several readings of a node at one time only the one that arrived last
    counts; if its value is not a number, that time has no point.
    """
    last = power.groupBy("node_id", "epoch_ms").agg(F.max_by("value", "seq").alias("value"))
    return (last.select("node_id", (F.col("epoch_ms") * 1000).alias("t"), parse_value("value").alias("v"))
            .where(F.col("v").isNotNull()))


def _lines(points: DataFrame, hours: DataFrame, bucket_us: int) -> DataFrame:
    """For each node and hour in ``hours``, its readings and the nearest outside, each with the next one."""
    points = points.withColumn("_bucket", F.floor(F.col("t") / F.lit(bucket_us)))
    own = points.groupBy("node_id", "_bucket").agg(F.min(F.struct("t", "v")).alias("first"), F.max(F.struct("t", "v")).alias("last"))
    wanted = hours.select("node_id", "_bucket").distinct().withColumn("wanted", F.lit(True))
    node = Window.partitionBy("node_id").rowsBetween(Window.unboundedPreceding, -1)
    edges = (own.join(wanted, ["node_id", "_bucket"], "full")
             .withColumn("_before", F.last("last", True).over(node.orderBy("_bucket")))
             .withColumn("_after", F.last("first", True).over(node.orderBy(F.col("_bucket").desc())))
             .where("wanted").select("node_id", "_bucket", F.explode(F.array("_before", "_after")).alias("e"))
             .where(F.col("e").isNotNull()).select("node_id", "_bucket", "e.t", "e.v"))
    needed = points.join(wanted, ["node_id", "_bucket"], "left_semi").select("node_id", "_bucket", "t", "v")
    hour = Window.partitionBy("node_id", "_bucket").orderBy("t")
    return (needed.unionByName(edges).withColumn("next_t", F.lead("t").over(hour))
            .withColumn("next_v", F.lead("v").over(hour)))


def job_energy(points: DataFrame, allocations: DataFrame, bucket_ms: int = BUCKET_MS) -> DataFrame:
    """Per job: allocated nodes and hours, the hours with known power, and the energy in them.

    ``energy`` is power times hours, summed over the job's nodes, and null if no
    power is known. Power is unknown before a node's first reading. Jobs that
    share a node each get its full power. A span without length has no hours.
    """
    bucket_us = bucket_ms * 1000
    spans = allocations.select("job_id", "node_id", "start_ts", "end_ts")
    length = F.greatest(F.unix_micros("end_ts") - F.unix_micros("start_ts"), F.lit(0))
    jobs = spans.groupBy("job_id").agg(F.count(F.lit(1)).alias("nodes"), (F.sum(length) / _HOUR_US).alias("node_hours"))
    lo = F.col("_bucket") * F.lit(bucket_us)
    pieces = bucketed_intervals(spans, bucket_ms=bucket_ms).select(
        "job_id", "node_id", "_bucket", F.greatest(F.unix_micros("start_ts"), lo).alias("a"),
        F.least(F.unix_micros("end_ts"), lo + F.lit(bucket_us)).alias("b"))
    met = (_lines(points, pieces, bucket_us).join(pieces, ["node_id", "_bucket"])
           .where((F.col("t") < F.col("b")) & (F.col("next_t").isNull() | (F.col("next_t") > F.col("a"))))
           .withColumn("a", F.greatest("a", "t")).withColumn("b", F.least("b", "next_t")))
    slope = F.coalesce((F.col("next_v") - F.col("v")) / (F.col("next_t") - F.col("t")), F.lit(0.0))
    middle = F.col("v") + slope * ((F.col("a") + F.col("b")) / 2 - F.col("t"))
    known = met.groupBy("job_id").agg(
        (F.sum(F.col("b") - F.col("a")) / _HOUR_US).alias("metered_hours"),
        F.sum(middle * (F.col("b") - F.col("a")) / _HOUR_US).alias("energy"))
    return jobs.join(known, "job_id", "left").select(
        "job_id", "nodes", "node_hours", F.coalesce("metered_hours", F.lit(0.0)).alias("metered_hours"), "energy")
