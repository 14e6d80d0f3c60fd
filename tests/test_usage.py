"""Shared nodes, energy, exact quantiles and feature ranking against SQL, and on small made-up cases."""

from __future__ import annotations

import datetime as dt
import random
from fractions import Fraction

import pytest

from jobscope.operators.energy import job_energy
from jobscope.operators.exposure import node_exposure
from jobscope.operators.quantiles import exact_quantiles, packed_quantiles

SPANS = "job_id long, node_id long, start_ts timestamp, end_ts timestamp"


def at(seconds: float) -> dt.datetime:
    return dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=seconds)


def test_exposure_equals_pairwise_comparison_however_the_time_line_is_cut(spark):
    draw = random.Random(4)
    spans = [(j, j % 3, a, a + draw.choice([0, 1, 5, 20, 200])) for j, a in enumerate(draw.choices(range(300), k=90))]
    labels = {j: int(j % 5 == 0) for j in range(90)}
    rows = spark.createDataFrame([(j, n, at(a), at(b)) for j, n, a, b in spans], SPANS)
    marked = spark.createDataFrame([*labels.items()], "job_id long, label int")
    for piece_ms in (7_000, 10 ** 9):
        got = {r.job_id: tuple(r)[3:] for r in node_exposure(rows, marked, piece_ms).collect()}
        for j, n, a, b in spans:
            met = [(x, c, d) for x, m, c, d in spans if m == n and x != j and max(a, c) < min(b, d)]
            odd = [m for m in met if labels[m[0]]]
            seconds = [sum(any(c <= t < d for _, c, d in some) for t in range(a, b)) for some in (met, odd)]
            assert got[j] == (len(met), len(odd), *seconds)


def test_energy_of_straight_lines(spark):
    points = spark.createDataFrame([(1, 10, 100.0), (1, 20, 200.0), (1, 3620, 200.0), (2, 0, 50.0)], "node_id long, s long, v double")
    points = points.selectExpr("node_id", f"s * 1000000 + {int(at(0).timestamp()) * 10 ** 6} AS t", "v")
    spans = [(1, 1, at(0), at(20)), (2, 1, at(15), at(7220)), (2, 2, at(0), at(3600)), (3, 3, at(0), at(3600)), (4, 1, at(5), at(5))]
    got = {r.job_id: r for r in job_energy(points, spark.createDataFrame(spans, SPANS)).collect()}
    assert got[1].energy == pytest.approx(150 * 10 / 3600) and got[1].metered_hours == pytest.approx(10 / 3600)
    assert got[2].nodes == 2 and got[2].energy == pytest.approx((175 * 5 + 200 * 7200) / 3600 + 50)
    assert (got[3].energy, got[3].metered_hours, got[3].node_hours) == (None, 0, 1)
    assert (got[4].energy, got[4].node_hours) == (None, 0)


@pytest.mark.parametrize("ranges", [2, 64])
def test_quantiles_of_ties_nulls_and_outliers(spark, ranges):
    draw = random.Random(6)
    groups = {None: [3.0], "A": [1.0] * 50 + [2.0] * 50, "a": [draw.lognormvariate(0, 9) for _ in range(999)],
              "b": [float(k) for k in range(20)] + [1e300, -1e300], "c": [0.0, 5.0]}
    rows = [(k, v) for k, values in groups.items() for v in values] + [("a", None), ("none", None)]
    wanted = {"low": Fraction(1, 100), "p50": Fraction(1, 2), "p95": Fraction(19, 20), "top": Fraction(1)}
    table = spark.createDataFrame(rows, "k string, v double").withColumnRenamed("v", "value")
    got = {r.k: tuple(r)[1:] for r in exact_quantiles(table, ["k"], "value", wanted, ranges).collect()}
    assert got == {k: (len(v), *[sorted(v)[-int(-f * len(v) // 1) - 1] for f in wanted.values()]) for k, v in groups.items()}


def test_packed_quantiles_are_exact_for_small_and_large_groups(spark):
    rows = [("a", [3.0, 1.0]), ("a", [2.0, 2.0]), ("b", [float(v % 37) for v in range(90)]), ("b", [-1.0]), ("c", [5.0])]
    packs = spark.createDataFrame(rows, "k string, vs array<double>")
    got = packed_quantiles(packs, ["k"], "vs", {"p50": Fraction(1, 2), "p95": Fraction(19, 20)}, most=10).collect()
    pooled = {k: sorted(v for key, vs in rows if key == k for v in vs) for k in "abc"}
    assert {tuple(r) for r in got} == {(k, len(v), v[-(-len(v) // 2) - 1], v[-(-19 * len(v) // 20) - 1]) for k, v in pooled.items()}
