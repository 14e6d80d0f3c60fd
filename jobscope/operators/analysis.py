"""The analysis matrix and its principal components.

The matrix has one row per compute node and UTC hour and one column per
untagged metric: the mean of that metric's valid readings in the hour. It is
built as a grouped aggregate in long form (partial per task), standardised
column by column with statistics from one small aggregate, and widened once
with a fixed feature list. Principal components come from the covariance
matrix, summed across tasks in one aggregate; only the small ``d x d`` result
is decomposed on the driver.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobscope.functions.timeutil import millis_to_ts
from jobscope.functions.values import parse_value
from jobscope.operators.common import small_side

HOUR_US = 3600 * 10 ** 6


def tagged_metrics(catalog_rows: DataFrame) -> DataFrame:
    """Metrics the catalog lists with component tags. Taken from the small
    catalog, so the readings are scanned only once."""
    return catalog_rows.where(F.col("kind") == "tagged").select("metric").distinct()


def long_matrix(kept: DataFrame, tagged: DataFrame) -> DataFrame:
    """``node_id, hour, feature, value``: mean of the valid readings of each
    untagged metric per node and UTC hour; cells with no valid reading are
    left out. ``kept`` holds ``node_id, metric, epoch_ms, value`` (text)."""
    untagged = kept.join(small_side(tagged), "metric", "left_anti")
    cells = untagged.select("node_id", F.date_trunc("hour", millis_to_ts("epoch_ms")).alias("hour"),
                            F.col("metric").alias("feature"), parse_value("value").alias("v"))
    return (cells.where(F.col("v").isNotNull())
            .groupBy("node_id", "hour", "feature").agg(F.avg("v").alias("value")))


def standardize_long(long: DataFrame) -> DataFrame:
    """Add ``z``: each value standardised over all values of its feature, with
    the population deviation; a constant feature gives 0."""
    stats = long.groupBy("feature").agg(F.avg("value").alias("_m"), F.stddev_pop("value").alias("_sd"),
                                        (F.min("value") == F.max("value")).alias("_flat"))
    z = F.when(F.col("_flat"), F.lit(0.0)).otherwise((F.col("value") - F.col("_m")) / F.col("_sd"))
    return long.join(F.broadcast(stats), "feature").withColumn("z", z).drop("_m", "_sd", "_flat")


def complete_rows(long: DataFrame, features: list[str]) -> DataFrame:
    """The long matrix restricted to (node_id, hour) rows that have a value
    for every feature; rows with any missing cell are dropped."""
    full = (long.where(F.col("feature").isin(features)).groupBy("node_id", "hour")
            .agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") == len(features)))
    return long.join(full.select("node_id", "hour"), ["node_id", "hour"], "left_semi")


def wide_matrix(long: DataFrame, features: list[str], value: str = "value") -> DataFrame:
    """One row per (node_id, hour) and one column per feature, by one
    conditional aggregate over the given feature list."""
    return long.groupBy("node_id", "hour").agg(*[
        F.max(F.when(F.col("feature") == f, F.col(value))).alias(f) for f in features])


def standardized_matrix(long: DataFrame, features: list[str]) -> DataFrame:
    """The complete rows of the matrix with every column standardised over
    the table (population deviation, a constant column becomes 0), wide.

    Standardising in long form needs one small aggregate per feature and a
    broadcast join on the feature name; the matrix is widened last.
    """
    z = standardize_long(complete_rows(long, features))
    return wide_matrix(z, features, "z")


def covariance(wide: DataFrame, features: list[str]) -> np.ndarray:
    """Sample covariance matrix of the feature columns, from one aggregate.

    The table reduces to its row count, column sums and the ``d (d + 1) / 2``
    sums of products in a single partial aggregate; only those numbers reach
    the driver, whatever the row count.
    """
    d = len(features)
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [F.sum(f).alias(f"s{i}") for i, f in enumerate(features)]
    aggs += [F.sum(F.col(features[i]) * F.col(features[j])).alias(f"p{i}_{j}")
             for i in range(d) for j in range(i, d)]
    row = wide.agg(*aggs).first()
    n = row["n"]
    sums = np.array([row[f"s{i}"] or 0.0 for i in range(d)])
    cov = np.zeros((d, d))
    for i in range(d):
        for j in range(i, d):
            c = ((row[f"p{i}_{j}"] or 0.0) - sums[i] * sums[j] / n) / max(n - 1, 1)
            cov[i, j] = cov[j, i] = c
    return cov


def leading_components(cov: np.ndarray, share: float) -> np.ndarray:
    """The fewest leading eigenvectors, as columns, that together hold ``share`` of the total variance."""
    values, vectors = np.linalg.eigh(cov)
    held = np.cumsum(values[::-1])
    count = int(np.searchsorted(held, share * held[-1])) + 1 if held[-1] > 0 else 0
    return vectors[:, ::-1][:, :count]


def pattern_errors(standardized: DataFrame, features: list[str], share: float = 0.95) -> DataFrame:
    """``node_id, hour, error, worst_feature``: how far each row of the matrix is from the usual pattern.

    The pattern is the space of the leading principal components that hold
    ``share`` of the variance. ``error`` is the squared distance to it, and
    ``worst_feature`` the column that adds most to it (the first of ``features``
    among equals). Only the ``d x d`` covariance reaches the driver.
    """
    usual = leading_components(covariance(standardized, features), share)
    outside = np.eye(len(features)) - usual @ usual.T  # takes a row to its part outside the pattern
    row = F.array(*[F.col(f"`{f}`") for f in features])
    squares = F.transform(F.lit(outside.tolist()), lambda weights: F.pow(F.aggregate(
        F.zip_with(weights, "row", lambda w, x: w * x), F.lit(0.0), lambda total, x: total + x), F.lit(2.0)))
    parts = standardized.select("node_id", "hour", row.alias("row")).select("node_id", "hour", squares.alias("squares"))
    return parts.select(
        "node_id", "hour", F.aggregate("squares", F.lit(0.0), lambda total, x: total + x).alias("error"),
        F.element_at(F.lit(features), F.array_position("squares", F.array_max("squares")).cast("int")).alias("worst_feature"))


def jobs_per_hour(allocations: DataFrame, labels: DataFrame) -> DataFrame:
    """``node_id, hour, jobs, logged``: the jobs that ran on a node in an hour, and how many of them have label 1."""
    first, last = (F.floor(t / F.lit(HOUR_US)) for t in (F.unix_micros("start_ts"), F.unix_micros("end_ts") - 1))
    ran = (allocations.where("end_ts > start_ts").select("node_id", "job_id", F.explode(F.sequence(first, last)).alias("number"))
           .select("node_id", "job_id", F.timestamp_micros(F.col("number") * F.lit(HOUR_US)).alias("hour")).distinct())
    odd = labels.where(F.col("label") == 1).select("job_id", "label").distinct()
    return ran.join(small_side(odd), "job_id", "left").groupBy("node_id", "hour").agg(
        F.sort_array(F.collect_list("job_id")).alias("jobs"), F.count("label").alias("logged"))


def pca_report(standardized: DataFrame, features: list[str]) -> DataFrame:
    """``component, feature, var_pct, loading`` for every component.

    Components are the eigenvectors of the covariance matrix, ordered by
    falling variance; each is signed so that its largest-magnitude loading is
    positive. ``var_pct`` is the component's share of the total variance in
    percent, rounded to two places. The covariance comes from one distributed
    aggregate; only the ``d x d`` matrix is decomposed on the driver.
    """
    spark: SparkSession = standardized.sparkSession
    d = len(features)
    values, vectors = np.linalg.eigh(covariance(standardized, features))
    order = np.argsort(values)[::-1]
    values, vectors = values[order], vectors[:, order]
    total = float(values.sum())
    rows = []
    for c in range(d):
        col = [float(vectors[i, c]) for i in range(d)]
        top = max(range(d), key=lambda i: abs(col[i]))
        sign = -1.0 if col[top] < 0 else 1.0
        share = float(values[c]) / total if total > 0 else 0.0
        for i, f in enumerate(features):
            rows.append((c + 1, f, round(100.0 * share, 2), sign * col[i]))
    return spark.createDataFrame(rows, "component int, feature string, var_pct double, loading double")
