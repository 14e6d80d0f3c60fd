"""The analysis matrix against DuckDB, and the PCA report against NumPy."""

from __future__ import annotations

import numpy as np
import pytest

from jobscope.operators import analysis as A
from jobscope.plans import analysis as P
from tests.conftest import assert_same, duck


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_standardize_matrix_matches_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same(P.standardize_matrix(spark, folder), P.STANDARDIZE_MATRIX_SQL, folder)


def standardized(folder):
    """The complete rows of the standardised matrix: a frame with one column per feature."""
    long = duck(folder).execute(P.LONG_MATRIX_SQL).df()
    wide = long.pivot_table(index=["node_id", "hour"], columns="feature", values="value").dropna()
    wide = wide[sorted(wide.columns)]
    return (wide - wide.mean()) / wide.std(ddof=0).replace(0.0, 1.0)


def test_pca_report_matches_numpy(spark, sf001):
    got = P.pca_report(spark, sf001).collect()
    wide = standardized(sf001)
    features = list(wide.columns)
    z = wide.to_numpy()
    vals, vecs = np.linalg.eigh(np.cov(z, rowvar=False))
    order = np.argsort(vals)[::-1]
    vals, vecs = vals[order], vecs[:, order]
    d = len(features)
    assert len(got) == d * d
    by = {(r.component, r.feature): r for r in got}
    for c in range(d):
        v = vecs[:, c]
        v = v if v[np.argmax(np.abs(v))] > 0 else -v
        for i, f in enumerate(features):
            r = by[(c + 1, f)]
            assert r.var_pct == pytest.approx(round(100 * vals[c] / vals.sum(), 2), abs=0.011)
            if c < d - 1 and vals[c] - vals[c + 1] > 1e-6 * vals[0] and (c == 0 or vals[c - 1] - vals[c] > 1e-6 * vals[0]):
                assert r.loading == pytest.approx(v[i], abs=1e-6)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_unusual_hours_match_numpy_and_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    wide = standardized(folder)
    z = wide.to_numpy()
    _, sizes, axes = np.linalg.svd(z, full_matrices=False)
    usual = axes[:np.argmax(np.cumsum(sizes ** 2) >= 0.95 * np.sum(sizes ** 2)) + 1]
    squares = (z - z @ usual.T @ usual) ** 2
    expected = {(node, hour.timestamp()): (row.sum(), wide.columns[row.argmax()]) for (node, hour), row in zip(wide.index, squares)}
    ran = {(n, h.timestamp()): (jobs, logged) for n, h, jobs, logged in duck(folder).execute(P.JOBS_PER_HOUR_SQL).fetchall()}
    got = P.unusual_node_hours(spark, folder).selectExpr("*", "unix_seconds(hour) AS s").collect()
    assert len(got) == len(expected)
    for r in got:
        error, worst = expected[r.node_id, r.s]
        assert r.error == pytest.approx(error, abs=1e-8) and r.worst_feature == worst
        assert (r.jobs, r.logged) == ran.get((r.node_id, r.s), ([], 0))
    assert any(r.jobs for r in got) and sum(r.error for r in got) <= 0.05 * (z ** 2).sum() + 1e-6


def test_a_matrix_without_variance_has_no_errors(spark):
    rows = spark.createDataFrame([(1, 1, 0.0, 0.0), (1, 2, 0.0, 0.0)], "node_id long, hour long, a double, b double")
    assert [tuple(r)[2:] for r in A.pattern_errors(rows, ["a", "b"]).collect()] == [(0.0, "a")] * 2
