"""Jobs over the raw sensor readings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobscope.functions.timeutil import instant_millis
from jobscope.operators import readings as R
from jobscope.plans.jobs import PARSED_VALUE_SQL
from jobscope.session import run_folder
from jobscope.sources.tables import Tables

#: The local span of the archive: first day, last day and the day after it.
SPAN_FIRST_DAY = "2024-03-30"
SPAN_LAST_DAY = "2024-04-01"
SPAN_STOP_DAY = "2024-04-02"


def list_metrics(spark: SparkSession, folder: str, names: list[str] | None = None) -> DataFrame:
    """All metric names present (or the given ones), with counts and natural rank."""
    return R.list_metrics(Tables(spark, folder).sensor_readings, names or ["*"])


def scan_readings_window(spark: SparkSession, folder: str, metrics=("core_load", "power"),
                         start: str = "2024-03-31 00:00:00", stop: str = "2024-04-01 00:00:00",
                         tags: dict[str, str] | None = None) -> DataFrame:
    """Readings of chosen metrics and tags in the half-open UTC range ``[start, stop)``."""
    lo = spark.range(1).select(instant_millis(start).alias("a"), instant_millis(stop).alias("b")).first()
    return R.scan_window(Tables(spark, folder).sensor_readings, list(metrics), lo.a, lo.b, tags)


def local_day_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Each local day of the span with readings: UTC bounds, slots, folder label, count."""
    return R.local_day_bounds(Tables(spark, folder).sensor_readings, SPAN_FIRST_DAY, SPAN_LAST_DAY)


def exclude_for_analysis(spark: SparkSession, folder: str) -> DataFrame:
    """Readings left for the analysis matrix after the metric deny list and node exclusions."""
    return R.exclude_for_analysis(Tables(spark, folder).sensor_readings)


def round_and_dedupe_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Readings rounded to the alignment unit, last arrival per channel and time, parsed."""
    return R.round_and_dedupe(Tables(spark, folder).sensor_readings)


def order_series(spark: SparkSession, folder: str) -> DataFrame:
    """Each reading's step within its channel in time order."""
    return R.order_series(Tables(spark, folder).sensor_readings)


def reading_quality(spark: SparkSession, folder: str, out: str | None = None) -> dict[str, DataFrame]:
    """Validate readings: write the quarantine and the valid rows, and report on both.

    One write sorts the readings into ``<out>/rows=quarantine`` (unparsable, with
    their ``reason``) and ``<out>/rows=valid``, each by local day. ``quarantine``
    and ``valid`` give these rows as they came. ``report`` counts rows, unparsable,
    repeated, late and out-of-span readings per metric and day.
    """
    out = out or run_folder(spark, "reading-quality")
    readings = Tables(spark, folder).sensor_readings
    flagged = R.quality_flags(readings, SPAN_FIRST_DAY, SPAN_STOP_DAY)
    flagged = flagged.withColumn("rows", F.when(F.col("reason").isNull(), "valid").otherwise("quarantine"))
    flagged.hint("rebalance", "rows", "day").write.mode("overwrite").partitionBy("rows", "day").parquet(out)
    written = spark.read.schema(flagged.schema).parquet(out)
    return {"report": R.quality_report(written),
            "quarantine": written.where("rows = 'quarantine'").select(*readings.columns, "reason", "day"),
            "valid": written.where("rows = 'valid'").select(*readings.columns, "day")}


def reading_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per metric and local day: rows, unparsable, repeated, late and out-of-span counts."""
    return reading_quality(spark, folder)["report"]


# Reference SQL (DuckDB).

LIST_METRICS_SQL = """
WITH c AS (SELECT metric, count(*) AS readings FROM sensor_readings GROUP BY metric),
runs AS (SELECT metric, readings, regexp_extract_all(metric, '([0-9]+|[^0-9]+)') AS r FROM c)
SELECT metric, readings,
       CAST(row_number() OVER (ORDER BY
         list_transform(r, lambda x: CASE WHEN regexp_matches(x, '^[0-9]')
                                     THEN {'t': '', 'l': length(CASE WHEN ltrim(x, '0') = '' THEN '0' ELSE ltrim(x, '0') END),
                                           'd': CASE WHEN ltrim(x, '0') = '' THEN '0' ELSE ltrim(x, '0') END}
                                     ELSE {'t': x, 'l': 0, 'd': ''} END), metric) AS INTEGER)
       AS natural_rank
FROM runs
"""

SCAN_READINGS_WINDOW_SQL = """
SELECT seq, metric, make_timestamptz(epoch_ms * 1000) AS ts, node, cmp, occ, id, rate, value
FROM sensor_readings
WHERE metric IN ('core_load', 'power')
  AND epoch_ms >= epoch_ms(TIMESTAMPTZ '2024-03-31 00:00:00+00')
  AND epoch_ms < epoch_ms(TIMESTAMPTZ '2024-04-01 00:00:00+00')
"""

LOCAL_DAY_BOUNDS_SQL = """
WITH d AS (SELECT CAST(timezone('Europe/Rome', make_timestamptz(epoch_ms * 1000)) AS DATE) AS day,
                  count(*) AS readings
           FROM sensor_readings GROUP BY 1),
b AS (SELECT day, timezone('Europe/Rome', CAST(day AS TIMESTAMP)) AS day_start,
             timezone('Europe/Rome', CAST(day + 1 AS TIMESTAMP)) AS day_end, readings FROM d
      WHERE day BETWEEN DATE '2024-03-30' AND DATE '2024-04-01')
SELECT day, day_start, day_end,
       CAST((epoch_ms(day_end) - epoch_ms(day_start)) // 10000 AS INTEGER) AS slots,
       'FROM_' || strftime(CAST(day AS TIMESTAMP), '%d_%m_%Y_%H%M%S') || '_TO_'
         || strftime(CAST(day + 1 AS TIMESTAMP), '%d_%m_%Y_%H%M%S') AS label,
       readings
FROM b
"""

EXCLUDE_FOR_ANALYSIS_SQL = """
SELECT seq, metric, CAST(regexp_extract(node, '^node([0-9]+)$', 1) AS BIGINT) AS node_id, epoch_ms, value
FROM sensor_readings
WHERE regexp_full_match(node, 'node[0-9]+')
  AND NOT (contains(metric, 'power') OR contains(metric, 'ASETEK') OR contains(metric, 'LITEON')
           OR contains(metric, 'PWR_IO') OR contains(metric, 'PWR_STORE') OR contains(metric, 'WINKCNT_P0'))
  AND ((CAST(regexp_extract(node, '^node([0-9]+)$', 1) AS BIGINT) - 1) % 45) + 1 NOT IN (1, 8, 9, 16)
"""

ROUND_AND_DEDUPE_SQL = f"""
WITH u AS (SELECT *, CASE WHEN metric = 'power' THEN 1000 ELSE 5000 END AS unit FROM sensor_readings),
t AS (SELECT *, CAST(round_even(epoch_ms / unit, 0) * unit AS BIGINT) AS t_ms FROM u)
SELECT metric, node, cmp, occ, id, rate, t_ms, max(seq) AS seq,
       {PARSED_VALUE_SQL.format(c='arg_max_null(value, seq)')} AS value
FROM t GROUP BY metric, node, cmp, occ, id, rate, t_ms
"""

ORDER_SERIES_SQL = """
SELECT seq, metric, node, epoch_ms,
       CAST(row_number() OVER (PARTITION BY metric, node, cmp, occ, id, rate ORDER BY epoch_ms, seq) - 1
            AS BIGINT) AS step
FROM sensor_readings
"""

READING_QUALITY_REPORT_SQL = f"""
WITH r AS (SELECT *, CAST(timezone('Europe/Rome', make_timestamptz(epoch_ms * 1000)) AS DATE) AS day,
  row_number() OVER (PARTITION BY metric, node, cmp, occ, id, rate, epoch_ms ORDER BY seq) > 1 AS repeated,
  coalesce(max(epoch_ms) OVER (PARTITION BY metric, node, cmp, occ, id, rate ORDER BY seq
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) > epoch_ms, false) AS late
  FROM sensor_readings)
SELECT metric, day, count(*) AS rows,
       count(*) FILTER (WHERE ({PARSED_VALUE_SQL.format(c='value')}) IS NULL) AS unparsable,
       count(*) FILTER (WHERE repeated) AS repeated,
       count(*) FILTER (WHERE late) AS late,
       count(*) FILTER (WHERE epoch_ms < epoch_ms(timezone('Europe/Rome', TIMESTAMP '2024-03-30 00:00:00'))
                           OR epoch_ms >= epoch_ms(timezone('Europe/Rome', TIMESTAMP '2024-04-02 00:00:00')))
         AS out_of_span
FROM r GROUP BY metric, day
"""
