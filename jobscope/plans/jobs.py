"""Jobs over the scheduler's job records and the sensor readings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from jobscope.operators import attribution as att
from jobscope.operators import jobs as J
from jobscope.operators import joblog as JL
from jobscope.operators import readings as R
from jobscope.session import run_folder
from jobscope.sources.tables import Tables


def admitted(spark: SparkSession, folder: str) -> DataFrame:
    """Admitted jobs: finished, under 8 hours, not on login nodes, instants in UTC."""
    return J.admit_jobs(Tables(spark, folder).job_records)


def allocations(spark: SparkSession, folder: str) -> DataFrame:
    """One allocation row per admitted job and node of its expanded host list."""
    return J.expand_job_hosts(admitted(spark, folder))


def monitored(spark: SparkSession, folder: str) -> DataFrame:
    """Allocations on monitored nodes, with the job's monitored node count."""
    return J.monitored_allocations(allocations(spark, folder))


def jobs_started_in_window(spark: SparkSession, folder: str, start: str = "2024-03-31 00:00:00",
                           stop: str = "2024-04-01 00:00:00") -> DataFrame:
    """Job records whose local start time lies in ``[start, stop)``."""
    return J.jobs_started_in(Tables(spark, folder).job_records, start, stop)


def merge_job_snapshots(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Merge the daily snapshots into the current job table; a job's latest, most finished one wins.

    Each run writes a new version of the table under ``out`` (a new run folder by
    default). Where ``out`` has one already, the snapshots of those days are merged
    into it whose rows differ from what the run before saw, however old they are.
    Order and batches make no difference, so merging a day again changes nothing.
    """
    folder_out = out or run_folder(spark, "jobs")
    out, seen = os.path.join(folder_out, "current"), os.path.join(folder_out, "days")
    jobs = Tables(spark, folder).job_records
    try:
        newest = spark.read.parquet(out).agg(F.max("version")).first()[0]
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        newest = None  # nothing merged yet
    row = F.xxhash64(*jobs.columns).cast("decimal(38,0)")
    days = jobs.groupBy("snapshot_day").agg(F.count(F.lit(1)).alias("n"), F.sum(row).alias("rows_hash"))
    current, number = None, 0
    if newest is not None:
        number = newest + 1
        current = spark.read.schema(jobs.schema).parquet(os.path.join(out, f"version={newest}"))
        try:
            merged = spark.read.schema(days.schema).parquet(os.path.join(seen, f"version={newest}"))
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            merged = spark.createDataFrame([], days.schema)  # not recorded: merge every day
        same = [days[c].eqNullSafe(merged[c]) for c in days.columns]
        new = days.join(merged, same, "left_anti").select(F.col("snapshot_day").alias("new_day"))
        jobs = jobs.join(F.broadcast(new), F.col("snapshot_day").eqNullSafe(F.col("new_day")), "left_semi")
    path = os.path.join(out, f"version={number}")
    J.merge_snapshots(current, jobs).write.parquet(path)
    days.write.parquet(os.path.join(seen, f"version={number}"))
    return spark.read.schema(jobs.schema).parquet(path)


def attributed(spark: SparkSession, folder: str) -> DataFrame:
    """Compute-node readings attributed to the monitored allocations running at the time."""
    t = Tables(spark, folder)
    return att.attribute_samples(R.compute_readings(t.sensor_readings), monitored(spark, folder))


def packed(spark: SparkSession, folder: str) -> DataFrame:
    """The valid values of :func:`attributed`, packed by job and metric."""
    t = Tables(spark, folder)
    return att.packed_values(R.compute_readings(t.sensor_readings), monitored(spark, folder))


def job_sensor_summary(spark: SparkSession, folder: str) -> DataFrame:
    """What each sensor read while each job ran: count, valid, min, max, mean."""
    return att.job_sensor_summary(attributed(spark, folder))


def job_sensor_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Per job, node, metric and hour of the run: count, valid, min, max, mean."""
    t = Tables(spark, folder)
    return att.job_sensor_hourly(R.compute_readings(t.sensor_readings), monitored(spark, folder))


def reading_quantiles_per_job(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 95th percentile per job and metric."""
    return att.reading_quantiles(packed(spark, folder))


# Reference SQL (DuckDB) for the jobs above, over views named after the tables.

#: A finite decimal number as a double, else NULL.
PARSED_VALUE_SQL = (r"CASE WHEN regexp_full_match(trim({c}), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)"
                    r"([eE][+-]?[0-9]+)?') AND NOT isinf(TRY_CAST(trim({c}) AS DOUBLE)) "
                    r"THEN TRY_CAST(trim({c}) AS DOUBLE) END")

ADMITTED_JOBS_SQL = """
SELECT DISTINCT job_id, nodes,
       timezone('Europe/Rome', start_time) AS start_ts,
       timezone('Europe/Rome', end_time) AS end_ts,
       CAST(date_diff('second', start_time, end_time) AS BIGINT) AS duration_s
FROM job_records
WHERE start_time IS NOT NULL AND end_time IS NOT NULL
  AND end_time - start_time >= INTERVAL 0 SECOND
  AND end_time - start_time < INTERVAL 8 HOUR
  AND NOT contains(nodes, 'fe')
"""

ALLOCATIONS_SQL = f"""
WITH adm AS ({ADMITTED_JOBS_SQL}),
parts AS (
  SELECT job_id, start_ts, end_ts,
         unnest(string_split(regexp_replace(replace(replace(nodes, ' ', ''), 'node', ''),
                                            '[\\[\\]]', '', 'g'), ',')) AS p
  FROM adm),
nums AS (
  SELECT job_id, start_ts, end_ts,
         CASE WHEN regexp_full_match(p, '[0-9]+') THEN [CAST(p AS BIGINT)]
              WHEN regexp_full_match(p, '[0-9]+-[0-9]+')
                   AND CAST(split_part(p, '-', 1) AS BIGINT) <= CAST(split_part(p, '-', 2) AS BIGINT)
              THEN range(CAST(split_part(p, '-', 1) AS BIGINT), CAST(split_part(p, '-', 2) AS BIGINT) + 1)
              ELSE [] END AS ids
  FROM parts)
SELECT DISTINCT job_id, unnest(ids) AS node_id, start_ts, end_ts FROM nums
"""

MONITORED_ALLOCATIONS_SQL = f"""
WITH a AS ({ALLOCATIONS_SQL}),
m AS (SELECT * FROM a WHERE ((node_id - 1) % 45) + 1 IN
      (17, 18, 19, 20, 21, 22, 23, 24, 34, 36, 37, 38, 39, 41, 42, 43, 44, 45))
SELECT job_id, node_id, start_ts, end_ts,
       CAST(count(*) OVER (PARTITION BY job_id) AS INTEGER) AS nodes_in_job
FROM m
"""

ATTRIBUTED_SAMPLES_SQL = f"""
WITH m AS ({MONITORED_ALLOCATIONS_SQL}),
r AS (SELECT seq, CAST(regexp_extract(node, '^node([0-9]+)$', 1) AS BIGINT) AS node_id,
             metric, cmp, occ, id, rate, make_timestamptz(epoch_ms * 1000) AS ts,
             {PARSED_VALUE_SQL.format(c='value')} AS value
      FROM sensor_readings WHERE regexp_matches(node, '^node[0-9]+$'))
SELECT r.seq, m.job_id, r.node_id, r.metric, r.cmp, r.occ, r.id, r.rate, r.ts, r.value
FROM r JOIN m ON r.node_id = m.node_id AND r.ts >= m.start_ts AND r.ts < m.end_ts
"""

JOB_SENSOR_HOURLY_SQL = f"""
WITH m AS ({MONITORED_ALLOCATIONS_SQL}),
r AS (SELECT CAST(regexp_extract(node, '^node([0-9]+)$', 1) AS BIGINT) AS node_id,
             metric, make_timestamptz(epoch_ms * 1000) AS ts,
             {PARSED_VALUE_SQL.format(c='value')} AS value
      FROM sensor_readings WHERE regexp_matches(node, '^node[0-9]+$'))
SELECT m.job_id, r.node_id, r.metric,
       CAST(floor(date_diff('microsecond', m.start_ts, r.ts) / 3600000000.0) AS INTEGER) AS run_hour,
       count(*) AS samples, count(r.value) AS valid, min(r.value) AS min_value,
       max(r.value) AS max_value, avg(r.value) AS mean_value
FROM r JOIN m ON r.node_id = m.node_id AND r.ts >= m.start_ts AND r.ts < m.end_ts
GROUP BY ALL
"""

JOB_SENSOR_SUMMARY_SQL = f"""
SELECT job_id, node_id, metric, count(*) AS samples, count(value) AS valid,
       min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value
FROM ({ATTRIBUTED_SAMPLES_SQL}) GROUP BY job_id, node_id, metric
"""

JOBS_STARTED_IN_WINDOW_SQL = """
SELECT job_id, nodes, start_time, end_time, state, snapshot_day FROM job_records
WHERE start_time >= TIMESTAMP '2024-03-31 00:00:00' AND start_time < TIMESTAMP '2024-04-01 00:00:00'
"""

LATEST_SNAPSHOTS_SQL = """
SELECT * EXCLUDE (rk) FROM (
  SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY snapshot_day DESC,
         (end_time IS NOT NULL) DESC, (coalesce(state, '') <> 'RUNNING') DESC) AS rk
  FROM job_records) WHERE rk = 1
"""


def read_job_log(spark: SparkSession, folder: str) -> DataFrame:
    """The anomalous-job log, one row per logged job."""
    return JL.read_job_log(Tables(spark, folder).job_log)


def label_jobs(spark: SparkSession, folder: str) -> DataFrame:
    """Admitted jobs labelled 1 when the anomaly log lists them, else 0."""
    return JL.label_jobs(admitted(spark, folder), read_job_log(spark, folder))


READ_JOB_LOG_SQL = r"""
WITH l AS (SELECT line_no, trim(line) AS line FROM job_log
           WHERE starts_with(trim(line), 'JOBID:')
             AND regexp_matches(trim(line), '^JOBID:\s*([0-9]+)\s*-\s*([0-9]{2}/[0-9]{2}/[0-9]{4})\s*-\s*([0-9]{2}:[0-9]{2})\s*-\s*(.*)$')),
p AS (SELECT line_no, line,
             regexp_extract(line, '^JOBID:\s*([0-9]+)\s*-\s*([0-9]{2}/[0-9]{2}/[0-9]{4})\s*-\s*([0-9]{2}:[0-9]{2})\s*-\s*(.*)$',
                            ['id', 'd', 't', 'x']) AS m FROM l),
q AS (SELECT line_no, line, CAST(m.id AS BIGINT) AS job_id,
             try_strptime(m.d || ' ' || m.t, '%d/%m/%Y %H:%M') AS started, trim(m.x) AS x FROM p),
r AS (SELECT line_no, job_id, started,
             regexp_extract(x, '^(\S+)', 1) AS workload,
             nullif(trim(regexp_extract(regexp_extract(x, '^(\S+)\s*(.*)$', 2), '^([^(\[]*)', 1)), '') AS args,
             CASE WHEN regexp_matches(x, '\([^)]*\)') THEN regexp_extract(x, '\(([^)]*)\)', 1) END AS allocation,
             contains(line, '[exec < 5min]') AS short FROM q)
SELECT job_id, arg_min_null(started, line_no) AS started, arg_min_null(workload, line_no) AS workload,
       arg_min_null(args, line_no) AS args, arg_min_null(allocation, line_no) AS allocation,
       arg_min_null(short, line_no) AS short
FROM r GROUP BY job_id
"""

LABEL_JOBS_SQL = f"""
WITH a AS (SELECT DISTINCT job_id FROM ({ADMITTED_JOBS_SQL})), g AS ({READ_JOB_LOG_SQL})
SELECT a.job_id, CASE WHEN g.job_id IS NULL THEN 0 ELSE 1 END AS label, g.workload,
       g.started AS logged_start
FROM a LEFT JOIN g USING (job_id)
"""
