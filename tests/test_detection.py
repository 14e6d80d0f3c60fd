"""How early anomalies are recognised, and whether synthetic ones help to train."""

from __future__ import annotations

import pytest
from jobscope.plans import classifier as C


def test_beginnings_know_nothing_of_later_steps(spark):
    points = [[float(k * k)] for k in range(11)]
    changed = points[:6] + [[-1000.0]] * 5
    rows = spark.createDataFrame([(1, points), (2, changed), (3, [])], "row_no long, points array<array<double>>")
    got = {(r.row_no, r.percent): r.points for r in C.beginnings(rows).collect()}
    assert [len(got[1, p]) for p in range(10, 101, 10)] == [2, 3, 4, 5, 6, 7, 8, 9, 10, 11]
    assert got[1, 50] == got[2, 50] != got[1, 60] != got[2, 60] and got[3, 100] == []
    assert got[1, 100] == C.prepared(rows).where("row_no = 1").first().points


def test_whole_series_count_at_every_percentage(spark, sf001, tmp_path):
    got = {r.percent: r for r in C.detection_delay(spark, sf001, epochs=1, out=str(tmp_path)).collect()}
    tests = C.real_split(spark, sf001).where("split = 'test'")
    assert list(sorted(got)) == list(range(10, 101, 10))
    assert {(r.series, r.anomalies) for r in got.values()} == {(tests.count(), tests.where("label = 1").count())}
    assert spark.read.parquet(str(tmp_path / "scores")).count() == 10 * tests.count()


def test_both_trainings_are_tested_alike(spark, sf01, tmp_path):
    got = {r.training: r for r in C.synthetic_data_benefit(spark, sf01, epochs=1, out=str(tmp_path)).collect()}
    real, mixed = got["real"], got["mixed"]
    assert (real.train_normal, real.test_normal, real.test_anomalous) == (mixed.train_normal, mixed.test_normal, mixed.test_anomalous)
    assert real.synthetic == 0 and mixed.train_anomalous == real.train_anomalous + mixed.synthetic == C.TRAINING_ANOMALIES
    scores = spark.read.parquet(str(tmp_path / "scores"))
    assert scores.count() == 2 * (real.test_normal + real.test_anomalous)


def test_series_are_parsed_once_before_they_are_split(spark, sf0001):
    plan = C.real_split(spark, sf0001)._jdf.queryExecution().toString()
    assert "from_json" not in plan
