"""Jobs over the training histories of repeated classifier runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobscope.operators import history as H
from jobscope.sources.tables import Tables


def read_history(spark: SparkSession, folder: str) -> DataFrame:
    """One row per run, metric and epoch of every well-formed history line."""
    return H.read_history(Tables(spark, folder).history_lines)


def mean_history_curves(spark: SparkSession, folder: str) -> DataFrame:
    """Mean training curves across runs, cut to the shortest run."""
    lines = Tables(spark, folder).history_lines
    return H.mean_curves(H.read_history(lines), H.curve_lengths(lines))


def final_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Last point of each mean training curve."""
    return H.final_points(mean_history_curves(spark, folder))


def training_history_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Runs, skipped lines, epochs, final and best mean value per metric."""
    return H.history_summary(Tables(spark, folder).history_lines)


# Reference SQL (DuckDB).

_METRICS_SQL = ", ".join(f"'{m}'" for m in H.HISTORY_METRICS)

HISTORY_PARSE_SQL = f"""
WITH f AS (SELECT line_no, string_split(line, '|') AS fs FROM history_lines),
c AS (SELECT line_no, fs, len(fs) >= 12 AND
             list_bool_and([coalesce(regexp_full_match(x, '{H.NUMBER_ARRAY_PATTERN[1:-1]}'), false)
                            FOR x IN fs[1:12]]) AS ok FROM f)
SELECT line_no, fs, ok FROM c
"""

READ_HISTORY_SQL = f"""
WITH p AS ({HISTORY_PARSE_SQL}),
m AS (SELECT line_no AS run_id, unnest([{_METRICS_SQL}]) AS metric,
             unnest(generate_series(1, 12)) AS i, fs FROM p WHERE ok),
v AS (SELECT run_id, metric,
             string_split(regexp_replace(trim(fs[i]), '^\\[|\\]$', '', 'g'), ',') AS items FROM m),
e AS (SELECT run_id, metric, unnest(items) AS item, generate_subscripts(items, 1) AS epoch
      FROM v WHERE trim(array_to_string(items, ',')) <> '')
SELECT run_id, metric, CAST(epoch AS INTEGER) AS epoch,
       CASE WHEN trim(item) = 'NaN' THEN NULL ELSE CAST(trim(item) AS DOUBLE) END AS value FROM e
"""

MEAN_HISTORY_CURVES_SQL = f"""
WITH h AS ({READ_HISTORY_SQL}),
cut AS (SELECT min(n) AS cut FROM (SELECT run_id, metric, max(epoch) AS n FROM h GROUP BY ALL)),
runs AS (SELECT count(DISTINCT run_id) AS runs FROM h)
SELECT metric, epoch, (SELECT runs FROM runs) AS runs,
       CASE WHEN count(value) = count(*) THEN avg(value) END AS value
FROM h WHERE epoch <= (SELECT cut FROM cut) GROUP BY metric, epoch
"""

FINAL_METRICS_SQL = f"""
WITH c AS ({MEAN_HISTORY_CURVES_SQL})
SELECT metric, epoch, value FROM c WHERE (metric, epoch) IN (SELECT (metric, max(epoch)) FROM c GROUP BY metric)
"""

TRAINING_HISTORY_SUMMARY_SQL = f"""
WITH p AS ({HISTORY_PARSE_SQL}),
t AS (SELECT count(*) FILTER (WHERE ok) AS runs, count(*) FILTER (WHERE NOT ok) AS skipped FROM p),
c AS ({MEAN_HISTORY_CURVES_SQL}),
f AS ({FINAL_METRICS_SQL}),
b AS (SELECT metric, CAST(max(epoch) AS INTEGER) AS epochs,
             CASE WHEN metric IN ('loss', 'val_loss') THEN min(value) ELSE max(value) END AS best_value
      FROM c GROUP BY metric),
n AS (SELECT unnest([{_METRICS_SQL}]) AS metric)
SELECT n.metric, t.runs, t.skipped, b.epochs, f.value AS final_value, b.best_value
FROM n CROSS JOIN t LEFT JOIN b USING (metric) LEFT JOIN f USING (metric)
"""
