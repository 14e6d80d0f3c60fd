"""The node-hour analysis matrix: whole-table standardisation and the PCA report."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobscope.operators import analysis as A
from jobscope.operators import readings as R
from jobscope.operators.catalog import read_catalog
from jobscope.plans import jobs as jobs_plans
from jobscope.plans.catalog import CATALOG_ROWS_SQL
from jobscope.plans.jobs import PARSED_VALUE_SQL
from jobscope.plans.readings import EXCLUDE_FOR_ANALYSIS_SQL
from jobscope.session import checkpoint_root, run_folder
from jobscope.sources.tables import Tables

REPORT_SCHEMA = "component int, feature string, var_pct double, loading double"


def long_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Mean valid reading of each untagged metric per compute node and UTC hour."""
    t = Tables(spark, folder)
    tagged = A.tagged_metrics(read_catalog(t.sensor_catalog))
    return A.long_matrix(R.exclude_for_analysis(t.sensor_readings), tagged)


def standardize_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Every cell of the analysis matrix standardised over its feature."""
    return A.standardize_long(long_matrix(spark, folder)).select("node_id", "hour", "feature", "z")


def feature_list(long: DataFrame) -> list[str]:
    """The matrix's feature names, sorted (one name per metric, a short list)."""
    return sorted(r.feature for r in long.select("feature").distinct().collect())


def principal_components(spark: SparkSession, folder: str) -> DataFrame:
    """Explained variance and loadings of each principal component."""
    checkpoint_root(spark)
    long = long_matrix(spark, folder).checkpoint()  # far smaller than the readings, and read several times
    features = feature_list(long)
    return A.pca_report(A.standardized_matrix(long, features), features)


def pca_report(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the PCA report as CSV with a header and read it back."""
    path = os.path.join(out or run_folder(spark, "pca"), "pca_report")
    principal_components(spark, folder).coalesce(1).write.mode("overwrite") \
        .option("header", True).csv(path)
    return spark.read.schema(REPORT_SCHEMA).option("header", True).csv(path)


def unusual_node_hours(spark: SparkSession, folder: str) -> DataFrame:
    """In which hours did a node's sensors break their usual pattern, and which jobs ran there then?"""
    checkpoint_root(spark)
    long = long_matrix(spark, folder).checkpoint()
    features = feature_list(long)
    errors = A.pattern_errors(A.standardized_matrix(long, features).checkpoint(), features)
    ran = A.jobs_per_hour(jobs_plans.allocations(spark, folder), jobs_plans.label_jobs(spark, folder))
    return errors.join(ran, ["node_id", "hour"], "left").select(
        "node_id", "hour", "error", "worst_feature", F.coalesce("jobs", F.array().cast("array<bigint>")).alias("jobs"),
        F.coalesce("logged", F.lit(0).cast("long")).alias("logged"))


# Reference SQL (DuckDB).

#: The analysis matrix in long form.
LONG_MATRIX_SQL = f"""
WITH r AS ({EXCLUDE_FOR_ANALYSIS_SQL}),
tagged AS (SELECT DISTINCT metric FROM ({CATALOG_ROWS_SQL}) WHERE kind = 'tagged'),
c AS (SELECT node_id, date_trunc('hour', make_timestamptz(epoch_ms * 1000)) AS hour, metric AS feature,
             {PARSED_VALUE_SQL.format(c='value')} AS v
      FROM r WHERE metric NOT IN (SELECT metric FROM tagged))
SELECT node_id, hour, feature, avg(v) AS value FROM c WHERE v IS NOT NULL GROUP BY ALL
"""

STANDARDIZE_MATRIX_SQL = f"""
WITH l AS ({LONG_MATRIX_SQL}),
s AS (SELECT feature, avg(value) AS m, stddev_pop(value) AS sd, min(value) = max(value) AS flat
      FROM l GROUP BY feature)
SELECT node_id, hour, feature, CASE WHEN flat THEN 0.0 ELSE (value - m) / sd END AS z
FROM l JOIN s USING (feature)
"""

#: The jobs that ran on each node in each UTC hour.
JOBS_PER_HOUR_SQL = f"""
WITH a AS (SELECT DISTINCT node_id, job_id, unnest(generate_series(date_trunc('hour', start_ts), end_ts - INTERVAL 1 MICROSECOND,
                                                                   INTERVAL 1 HOUR)) AS hour
           FROM ({jobs_plans.ALLOCATIONS_SQL}) WHERE end_ts > start_ts)
SELECT node_id, hour, list(job_id ORDER BY job_id) AS jobs, count(*) FILTER (WHERE label = 1) AS logged
FROM a JOIN ({jobs_plans.LABEL_JOBS_SQL}) USING (job_id) GROUP BY ALL
"""
