"""Which job allocations shared their node with other jobs, and for how long.

Each node has a time line of starts and ends. One pass over it in time order
counts the jobs running at each moment, so shared time and the number of jobs
met follow from running totals at an allocation's own start and end. Nothing is
paired: a node where a thousand jobs overlap costs a thousand rows.

Spans are cut at fixed times, and each piece of a node's time line is swept on its
own; what the pieces find adds up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobscope.operators.attribution import bucketed_intervals
from jobscope.operators.common import small_side

#: Length of the pieces of a node's time line.
PIECE_MS = 7 * 24 * 3600 * 1000


def node_exposure(allocations: DataFrame, labels: DataFrame, piece_ms: int = PIECE_MS) -> DataFrame:
    """Per allocation: the other jobs met on its node, and the seconds shared with any.

    ``allocations`` has one row per job and node with ``start_ts`` and
    ``end_ts``; ``labels`` has ``job_id`` and ``label`` (1: anomalous). Added:
    ``others`` and ``shared_s``, and the same for anomalous jobs alone as
    ``anomalous_others`` and ``anomalous_s``. Time with several others counts
    once. Spans that only touch do not meet, and one without length meets none.
    """
    base = (allocations.select("job_id", "node_id", "start_ts", "end_ts")
            .join(small_side(labels.select("job_id", "label")), "job_id", "left")
            .withColumn("label", F.coalesce("label", F.lit(0))))
    lo = F.col("_bucket") * F.lit(piece_ms * 1000)
    start, end = F.unix_micros("start_ts"), F.unix_micros("end_ts")
    pieces = bucketed_intervals(base, bucket_ms=piece_ms).select(
        "job_id", "node_id", "label", "_bucket", (start >= lo).alias("begins"),
        F.greatest(start, lo).alias("from"), F.least(end, lo + F.lit(piece_ms * 1000)).alias("to"))
    events = pieces.select("job_id", "node_id", "label", "_bucket", F.explode(F.array(
        F.struct(F.col("from").alias("t"), F.lit(1).alias("step"), F.col("begins").cast("int").alias("begun")),
        F.struct(F.col("to").alias("t"), F.lit(-1).alias("step"), F.lit(0).alias("begun")))).alias("e")) \
        .select("job_id", "node_id", "label", "_bucket", "e.*")

    line = Window.partitionBy("node_id", "_bucket").orderBy("t")
    upto, before = (line.rangeBetween(Window.unboundedPreceding, k) for k in (0, -1))
    odd = F.col("label")
    swept = (events
             .withColumn("running", F.sum("step").over(upto)).withColumn("odd_running", F.sum(F.col("step") * odd).over(upto))
             .withColumn("begun_upto", F.sum("begun").over(upto)).withColumn("odd_upto", F.sum(F.col("begun") * odd).over(upto))
             .withColumn("begun_before", F.coalesce(F.sum("begun").over(before), F.lit(0)))
             .withColumn("odd_before", F.coalesce(F.sum(F.col("begun") * odd).over(before), F.lit(0)))
             .withColumn("lasts", F.coalesce(F.lead("t").over(line) - F.col("t"), F.lit(0))))

    def time(condition):
        """Microseconds before ``t`` in which the condition on the running jobs held."""
        return F.coalesce(F.sum(F.when(condition, F.col("lasts")).otherwise(0)).over(before), F.lit(0))

    timed = (swept.withColumn("shared", time(F.col("running") >= 2))
             .withColumn("odd_1", time(F.col("odd_running") >= 1)).withColumn("odd_2", time(F.col("odd_running") >= 2)))
    # At an end: all begun before it. At an own start: less those begun by then, plus those that still run.
    ends = F.col("step") < 0
    met = (F.when(ends, F.col("begun_before")).when(F.col("begun") == 1, F.col("running") - 1 - F.col("begun_upto"))
           .otherwise(-F.col("begun_before")))
    odd_met = (F.when(ends, F.col("odd_before")).when(F.col("begun") == 1, F.col("odd_running") - odd - F.col("odd_upto"))
               .otherwise(-F.col("odd_before")))
    odd_time = F.when(odd == 1, F.col("odd_2")).otherwise(F.col("odd_1"))
    found = timed.groupBy("job_id", "node_id").agg(
        F.sum(met).alias("others"), F.sum(odd_met).alias("anomalous_others"),
        (F.sum(-F.col("step") * F.col("shared")) / 1e6).alias("shared_s"),
        (F.sum(-F.col("step") * odd_time) / 1e6).alias("anomalous_s"))
    return base.join(found, ["job_id", "node_id"], "left").select(
        "job_id", "node_id", "label", *[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in ("others", "anomalous_others")],
        *[F.coalesce(c, F.lit(0.0)).alias(c) for c in ("shared_s", "anomalous_s")])
