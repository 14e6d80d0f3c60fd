"""The sequence classifier: gradients, training mechanics, scoring laws and the
per-job assembly."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from jobscope.plans import classifier as C


def _toy(spark, n=48, steps=24, width=18, seed=3):
    # Made-up series for the test: anomalous ones drift upwards on every feature.
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        label = i % 2
        x = rng.normal(size=(steps, width))
        if label:
            x += np.linspace(0, 3, steps)[:, None]
        rows.append((f"T{i}", label, x.tolist()))
    return spark.createDataFrame(rows, "key string, label int, points array<array<double>>")


def test_assembled_sequences_have_fixed_width(spark, sf001):
    seqs = C.assemble_sequences(spark, sf001).collect()
    assert seqs
    for r in seqs:
        assert r.steps == len(r.points) > 0
        assert all(len(s) == 18 for s in r.points)
        assert r.label in (0, 1)


def test_readings_of_a_job_are_not_moved_again_once_attributed(spark, sf0001):
    plan = C.assemble_sequences(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    moved = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert any("window" in line for line in moved)
    assert not any("slot" in line for line in moved)


@pytest.fixture
def donors(monkeypatch):
    """The donors of every set of synthetic series made in a test."""
    seen = []
    real = C.O.oversample

    def oversample(series, *args, **kwargs):
        seen.append(series.select("row_no", "points").collect())
        return real(series, *args, **kwargs)

    monkeypatch.setattr(C.O, "oversample", oversample)
    return seen


def test_synthetic_series_never_cross_the_split(spark, sf01, donors, tmp_path):
    history = C.classification_experiment(spark, sf01, epochs=1, out=str(tmp_path))
    assert history.count() == 12
    train, test = ({r.row_no for r in rows} for rows in donors)
    assert train and test and not train & test
    counts = {(r.split, r.label, r.origin): r.series for r in spark.read.parquet(str(tmp_path / "class_counts")).collect()}
    assert counts["train", 1, "synthetic"] > counts["test", 1, "synthetic"] > 0
    assert 0.9 * C.ANOMALY_TARGET <= sum(n for (_, label, _), n in counts.items() if label == 1) <= C.ANOMALY_TARGET


def test_series_are_standardised_before_oversampling(spark, sf01, donors, tmp_path):
    got = {r.origin: r for r in C.oversampling_validation(spark, sf01, epochs=1, out=str(tmp_path)).collect()}
    assert got["all"].series == got["real"].series + got["synthetic"].series > 44
    assert all(0 <= r.accuracy <= 1 for r in got.values())
    for row in [r for rows in donors for r in rows]:
        assert np.abs(np.mean(row.points, axis=0)).max() < 1e-6
    running = spark.read.parquet(str(tmp_path / "running_accuracy"))
    assert running.count() == got["all"].series
    errors = spark.read.parquet(str(tmp_path / "misclassified")).groupBy("origin").agg(F.sum("errors").alias("n"))
    for r in errors.collect():
        assert r.n == round((1 - got[r.origin].accuracy) * got[r.origin].series)


def test_saved_models_score_series_and_jobs(spark, sf0001):
    assert C.fit_sequence_classifier(spark, sf0001, epochs=1).count() == 12
    scored = C.score_sequences(spark, sf0001).collect()
    assert len(scored) == C.SP.sequences_of(spark, sf0001).count()
    assert all(0 <= r.score <= 1 for r in scored)
    jobs = C.job_anomaly_scores(spark, sf0001).orderBy("rank").collect()
    assert [r.rank for r in jobs] == list(range(1, len(jobs) + 1))
    assert [r.score for r in jobs] == sorted((r.score for r in jobs), reverse=True)


def test_synthetic_series_are_as_many_as_asked_for_and_not_empty(spark):
    schema = "row_no long, label int, steps int, width int, points array<array<double>>"
    donors = [(i, 1, n, 1, [[float(k)] for k in range(n)]) for i, n in enumerate([1, 2, 3, 4, 5, 30])]
    made = C._synthetic(spark.createDataFrame(donors, schema), 40, 0).collect()
    assert len(made) == 40 and all(r.points for r in made)
    assert C._synthetic(spark.createDataFrame(donors[:2], schema), 5, 0).count() <= 5


def test_the_study_splits_series_that_are_parsed_already(spark, sf0001, monkeypatch, tmp_path):
    plans = []

    def ranked_series(series, *_):
        plans.append(series._jdf.queryExecution().toString())
        raise InterruptedError

    monkeypatch.setattr(C.D, "shuffle_and_cap", ranked_series)
    with pytest.raises(InterruptedError):
        C.run_study(spark, sf0001, 1, str(tmp_path))
    assert plans and "from_json" not in plans[0]
