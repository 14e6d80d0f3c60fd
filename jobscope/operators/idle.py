"""What sensors read while no job ran on their node."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobscope.functions.hosts import expand_host_list
from jobscope.functions.timeutil import DEFAULT_ZONE, local_date, local_midnight, local_to_instant
from jobscope.operators.attribution import BUCKET_MS, bucketed_intervals
from jobscope.operators.common import small_side
from jobscope.operators.jobs import LOGIN_MARKER


def busy_periods(current_jobs: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Per node the periods in which any job ran: ``node_id, start_ts, end_ts``, apart from each other.

    ``current_jobs`` has one row per job, of any state and length. A job without
    an end runs to the end of its ``snapshot_day``; one that ends no later than it
    starts never ran, nor did jobs on login nodes.
    """
    end = F.coalesce(local_to_instant("end_time", zone), local_midnight(F.date_add("snapshot_day", 1), zone))
    runs = (current_jobs.where(~F.col("nodes").contains(LOGIN_MARKER))
            .select(F.explode(expand_host_list("nodes")).alias("node_id"), local_to_instant("start_time", zone).alias("start_ts"),
                    end.alias("end_ts")).where(F.col("end_ts") > F.col("start_ts")).distinct())
    node = Window.partitionBy("node_id").orderBy("start_ts", "end_ts")  # a node runs few jobs at a time
    until = F.max("end_ts").over(node.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce((F.col("start_ts") > until).cast("int"), F.lit(1))
    numbered = runs.withColumn("_new", begins).withColumn("_period", F.sum("_new").over(node.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("node_id", "_period").agg(F.min("start_ts").alias("start_ts"), F.max("end_ts").alias("end_ts")).drop("_period")


def activity_outside_jobs(compute: DataFrame, busy: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Per local day, node and metric: readings while jobs ran and while none did, their means, and the idle seconds.

    ``compute`` are readings with ``node_id``, ``metric``, ``ts`` and ``value``; those without a
    value are left out. A reading lies in one :func:`busy_periods` row at most.
    """
    valid = compute.where(F.col("value").isNotNull()).select(
        "node_id", "metric", "ts", "value", F.floor(F.unix_millis("ts") / F.lit(BUCKET_MS)).alias("_bucket"))
    pieces = small_side(bucketed_intervals(busy).select(F.col("node_id").alias("_node"), F.col("_bucket").alias("_hour"), "start_ts", "end_ts"))
    within = ((F.col("node_id") == F.col("_node")) & (F.col("_bucket") == F.col("_hour"))
              & (F.col("ts") >= F.col("start_ts")) & (F.col("ts") < F.col("end_ts")))
    ran = F.col("_node").isNotNull()
    read = (valid.join(pieces, within, "left").groupBy(local_date("ts", zone).alias("day"), "node_id", "metric")
            .agg(F.count_if(ran).alias("busy"), F.count_if(~ran).alias("idle"), F.avg(F.when(ran, F.col("value"))).alias("busy_mean"),
                 F.avg(F.when(~ran, F.col("value"))).alias("idle_mean")))
    lo, hi = (F.unix_micros(local_midnight(day, zone)) for day in (F.col("day"), F.date_add("day", 1)))
    days = F.explode(F.sequence(local_date("start_ts", zone), local_date("end_ts", zone)))
    used = (busy.withColumn("day", days).groupBy("day", "node_id")
            .agg(F.sum(F.greatest(F.least(F.unix_micros("end_ts"), hi) - F.greatest(F.unix_micros("start_ts"), lo), F.lit(0))).alias("_used")))
    return (read.join(used, ["day", "node_id"], "left")
            .withColumn("idle_s", (hi - lo - F.coalesce("_used", F.lit(0))) / 1e6).drop("_used")
            .select("day", "node_id", "metric", "busy", "idle", "busy_mean", "idle_mean", "idle_s"))
