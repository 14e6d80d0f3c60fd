"""Long-term summaries of sensor readings, corrected by every load."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from jobscope.functions.values import parse_value
from jobscope.operators import rollup as R
from jobscope.operators.readings import CHANNEL
from jobscope.plans.jobs import PARSED_VALUE_SQL
from jobscope.session import run_folder
from jobscope.sources.tables import Tables


def _newest(spark: SparkSession, path: str) -> DataFrame | None:
    """The rows of each day's newest version, or None before the first load."""
    try:
        rows = spark.read.parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    newest = rows.groupBy("day").agg(F.max("version").alias("version"))
    return rows.join(F.broadcast(newest), ["day", "version"], "left_semi")


def load_history(spark: SparkSession, readings: DataFrame, out: str) -> None:
    """Add a load of readings to the history in ``out``, and correct all summaries that it touches.

    The local days of the load, however old, get a new version of their readings and
    summaries; other days are not read or written. Loading the same readings again
    changes nothing, and any split into loads ends in the same summaries.
    """
    kept, summed = os.path.join(out, "readings"), os.path.join(out, "summaries")
    parsed = readings.select(*CHANNEL, "epoch_ms", "seq", parse_value("value").alias("value"))
    load, touched = R.with_local_day(parsed)
    before = _newest(spark, kept)
    version = 0
    if before is not None:
        version = spark.read.parquet(kept).agg(F.max("version")).first()[0] + 1
        load = load.unionByName(before.where(F.col("day").isin(touched)).select(*load.columns))
    target = os.path.join(kept, f"version={version}")
    R.last_arrived(load).hint("rebalance", "day").write.partitionBy("day").parquet(target)
    R.summaries(spark.read.parquet(target)).hint("rebalance", "day").write.partitionBy("day").parquet(os.path.join(summed, f"version={version}"))


def sensor_history(spark: SparkSession, out: str) -> DataFrame:
    """The current summaries of the history in ``out``."""
    return _newest(spark, os.path.join(out, "summaries")).drop("day", "version")


def sensor_history_rollup(spark: SparkSession, folder: str, loads: int = 2) -> DataFrame:
    """Load the readings in order of arrival, in ``loads`` parts, and return the summaries."""
    out = run_folder(spark, "sensor-history")
    readings = Tables(spark, folder).sensor_readings
    first, last = readings.agg(F.min("seq"), F.max("seq")).first()
    part = F.floor((F.col("seq") - first) * loads / (last - first + 1))
    for k in range(loads):
        load_history(spark, readings.where(part == k), out)
    return sensor_history(spark, out)


# Reference SQL (DuckDB).

SENSOR_HISTORY_SQL = f"""
WITH w AS (SELECT metric, node, cmp, occ, id, rate, epoch_ms, arg_max_null(value, seq) AS value FROM sensor_readings GROUP BY ALL),
v AS (SELECT * EXCLUDE (value), {PARSED_VALUE_SQL.format(c='value')} AS v, make_timestamptz(epoch_ms * 1000) AS ts FROM w),
p AS (SELECT *, 'hour' AS level, make_timestamptz(epoch_ms // 3600000 * 3600000000) AS start FROM v
      UNION ALL SELECT *, 'day', timezone('Europe/Rome', CAST(CAST(timezone('Europe/Rome', ts) AS DATE) AS TIMESTAMP)) FROM v)
SELECT metric, node, cmp, occ, id, rate, level, start, count(*) AS readings, count(v) AS valid, min(v) AS min_value, max(v) AS max_value,
       avg(v) AS mean_value, arg_max(v, epoch_ms) FILTER (WHERE v IS NOT NULL) AS last_value
FROM p GROUP BY metric, node, cmp, occ, id, rate, level, start
"""
