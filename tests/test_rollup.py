"""Summaries of sensor history equal SQL over all readings, however they were loaded."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from jobscope.functions.values import parse_value
from jobscope.operators import rollup as R
from jobscope.plans import rollup as P
from jobscope.sources.tables import read_table
from tests.conftest import assert_same


@pytest.mark.parametrize("which,loads", [("odd", 1), ("sf0001", 3)])
def test_history_matches_sql(spark, which, loads, request):
    folder = request.getfixturevalue(which)
    assert_same(P.sensor_history_rollup(spark, folder, loads), P.SENSOR_HISTORY_SQL, folder)


def test_loads_in_any_order_and_again(spark, sf0001, tmp_path):
    readings = read_table(spark, sf0001, "sensor_readings")
    out = str(tmp_path / "history")
    for k in (1, 0, 1):
        P.load_history(spark, readings.where(F.col("seq") % 2 == k), out)
    assert_same(P.sensor_history(spark, out), P.SENSOR_HISTORY_SQL, sf0001)


def test_a_load_leaves_other_days_as_they_were(spark, sf0001, tmp_path):
    readings = read_table(spark, sf0001, "sensor_readings").where("metric = 'power'")
    out = str(tmp_path / "history")
    P.load_history(spark, readings, out)
    late = readings.orderBy("epoch_ms").limit(1).withColumn("seq", F.lit(10 ** 12)).withColumn("value", F.lit("-5"))
    P.load_history(spark, late, out)
    days = spark.read.parquet(out + "/summaries").where("version = 1").select("day").distinct().count()
    assert days == 1 and P.sensor_history(spark, out).where("min_value = -5").count() == 2
    assert P.sensor_history(spark, out).where("level = 'day'").agg(F.sum("readings")).first()[0] == readings.select(
        "node", "rate", "epoch_ms").distinct().count()


def test_readings_are_summed_without_sorting_them(spark, sf0001):
    parsed = read_table(spark, sf0001, "sensor_readings").withColumn("value", parse_value("value"))
    load, days = R.with_local_day(parsed)
    assert days
    for step in (R.last_arrived(load), R.summaries(load)):
        assert "SortAggregate" not in step._jdf.queryExecution().executedPlan().toString()
