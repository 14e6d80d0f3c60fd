"""Job records: admission, host expansion, monitored allocations, snapshots.

A job record carries a compressed host list and local wall-clock start and end
times. Admission keeps finished jobs shorter than a limit that ran on compute
nodes; expansion turns each into one allocation row per node, which is what
readings are attributed to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobscope.functions.hosts import expand_host_list
from jobscope.functions.timeutil import DEFAULT_ZONE, local_to_instant
from jobscope.functions.values import block_position

#: Positions, within each block of 45 nodes, of the nodes whose telemetry is
#: sliced per job.
MONITORED_POSITIONS = [17, 18, 19, 20, 21, 22, 23, 24, 34, 36, 37, 38, 39, 41, 42, 43, 44, 45]

#: Substring that marks a login node in a host list.
LOGIN_MARKER = "fe"


def admit_jobs(jobs: DataFrame, limit_hours: int = 8, login_marker: str = LOGIN_MARKER,
               zone: str = DEFAULT_ZONE) -> DataFrame:
    """Finished jobs with ``0 <= end - start < limit`` that ran on no login node.

    Times are read as wall-clock times of ``zone`` and returned as instants
    ``start_ts`` and ``end_ts``; ``duration_s`` is the wall-clock duration in
    whole seconds. Repeated records of one job collapse.
    """
    limit = F.expr(f"INTERVAL {int(limit_hours)} HOURS")
    dur = F.col("end_time") - F.col("start_time")
    admitted = (jobs
                .where(F.col("start_time").isNotNull() & F.col("end_time").isNotNull())
                .where((dur >= F.expr("INTERVAL 0 SECONDS")) & (dur < limit))
                .where(~F.col("nodes").contains(login_marker))
                .select("job_id", "nodes", "start_time", "end_time")
                .dropDuplicates())
    return admitted.select(
        "job_id", "nodes",
        local_to_instant("start_time", zone).alias("start_ts"),
        local_to_instant("end_time", zone).alias("end_ts"),
        F.expr("timestampdiff(SECOND, start_time, end_time)").cast("bigint").alias("duration_s"),
    )


def expand_job_hosts(admitted: DataFrame, prefix: str = "node") -> DataFrame:
    """One allocation row per distinct (job_id, node_id) of each admitted job."""
    return (admitted
            .select("job_id", F.explode(expand_host_list("nodes", prefix)).alias("node_id"),
                    "start_ts", "end_ts")
            .dropDuplicates(["job_id", "node_id"]))


def monitored_allocations(allocations: DataFrame, positions=None, block: int = 45) -> DataFrame:
    """Allocations on monitored nodes, with ``nodes_in_job`` monitored nodes per job.

    A partly monitored job keeps only its monitored nodes. The per-job count is
    a window over one job's allocations, which is bounded by its node count.
    """
    positions = MONITORED_POSITIONS if positions is None else positions
    kept = allocations.where(block_position("node_id", block).isin(positions))
    return kept.withColumn("nodes_in_job",
                           F.count(F.lit(1)).over(Window.partitionBy("job_id")).cast("int"))


def jobs_started_in(jobs: DataFrame, start: str, stop: str) -> DataFrame:
    """Job records with ``start <= start_time < stop``, wall-clock times compared directly.

    Every record is kept, repeated rows and several snapshots of one job included.
    """
    lo = F.lit(start).cast("timestamp_ntz")
    hi = F.lit(stop).cast("timestamp_ntz")
    return (jobs.where((F.col("start_time") >= lo) & (F.col("start_time") < hi))
            .select("job_id", "nodes", "start_time", "end_time", "state", "snapshot_day"))


def latest_snapshots(jobs: DataFrame) -> DataFrame:
    """One row per job: its latest snapshot, preferring a finished record.

    Among rows of the latest ``snapshot_day``, a row with an ``end_time`` wins,
    then one whose state is not ``RUNNING``; remaining ties are exact repeats.
    The choice is a ``max_by`` aggregate, so it merges map-side and gives the
    same table for any order or batching of the snapshots.
    """
    cols = jobs.columns
    rank = F.struct(
        F.col("snapshot_day"),
        F.col("end_time").isNotNull().cast("int"),
        (F.coalesce(F.col("state"), F.lit("")) != "RUNNING").cast("int"),
        # a deterministic final tie-break among exact repeats
        F.xxhash64(*[F.col(c) for c in cols]),
    )
    best = jobs.groupBy("job_id").agg(F.max_by(F.struct(*cols), rank).alias("_r"))
    return best.select("_r.*")


def merge_snapshots(current: DataFrame | None, snapshot: DataFrame) -> DataFrame:
    """Upsert one day's snapshot into the current job table."""
    if current is None:
        return latest_snapshots(snapshot)
    return latest_snapshots(current.unionByName(snapshot))
