"""Reading scans, metric lists, day bounds, quality, rounding and ordering."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from jobscope.operators import readings as R
from jobscope.plans import readings as P
from jobscope.sources.tables import Tables
from tests.conftest import assert_same


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_reading_queries_match_sql(spark, which, request):
    folder = request.getfixturevalue(which)
    assert_same(P.list_metrics(spark, folder), P.LIST_METRICS_SQL, folder)
    assert_same(P.scan_readings_window(spark, folder), P.SCAN_READINGS_WINDOW_SQL, folder)
    assert_same(P.local_day_bounds(spark, folder), P.LOCAL_DAY_BOUNDS_SQL, folder)
    assert_same(P.exclude_for_analysis(spark, folder), P.EXCLUDE_FOR_ANALYSIS_SQL, folder)
    assert_same(P.round_and_dedupe_readings(spark, folder), P.ROUND_AND_DEDUPE_SQL, folder)
    assert_same(P.order_series(spark, folder), P.ORDER_SERIES_SQL, folder)
    assert_same(P.reading_quality_report(spark, folder), P.READING_QUALITY_REPORT_SQL, folder)


def test_quality_writes_quarantine_and_valid(spark, sf0001):
    res = P.reading_quality(spark, sf0001)
    q, v = res["quarantine"], res["valid"]
    readings = spark.read.parquet(sf0001 + "/sensor_readings.parquet")
    both = q.drop("reason", "day").unionByName(v.drop("day"))
    assert both.exceptAll(readings).count() == 0 and readings.exceptAll(both).count() == 0
    assert q.count() and v.count() and q.where(F.col("reason").isNull()).count() == 0


RAW = ("seq long, metric string, epoch_ms long, node string, cmp string, occ string, id string, rate string, value string")


def test_late_and_repeated_readings_are_flagged_across_chunks(spark):
    rows = [(seq, "m", ms, node, None, occ, None, None, value) for seq, ms, node, occ, value in [
        (1, 5_000, "node1", "0", "1"), (2, 95_000, "node1", "0", "n/a"), (3, 5_000, "node1", "0", "2"), (4, 94_000, "node1", "0", " "),
        (5, 95_000, "node1", "0", "3"), (6, 99_000, "node1", "0", "4"), (7, 1_000, "node1", None, "5"), (8, 1_000, "node1", None, None),
        (9, None, "node1", "0", "6"), (10, None, "node1", "0", "7"), (11, 98_000, "node1", "0", "8"), (11, 98_000, "node1", "0", "8"),
        (12, 500, None, "0", "9"), (13, 400, None, "0", "9")]]
    flagged = R.quality_flags(spark.createDataFrame(rows, RAW), "1970-01-01", "1970-01-02", chunk_ms=10_000)
    got = flagged.select("seq", "late", "repeated", "reason").collect()
    assert len(got) == len(rows)
    assert sorted(r.seq for r in got if r.late) == [3, 4, 11, 11, 13]
    assert sorted(r.seq for r in got if r.repeated) == [3, 5, 8, 10, 11]
    assert {r.seq: r.reason for r in got if r.reason} == {2: "not_a_number", 4: "empty", 8: "null"}
    assert sorted(map(repr, flagged.select(*[c.split()[0] for c in RAW.split(", ")]).collect())) == sorted(
        map(repr, spark.createDataFrame(rows, RAW).collect()))


def test_readings_are_shuffled_once_for_their_flags(spark):
    flagged = R.quality_flags(spark.createDataFrame([], RAW), "2024-03-30", "2024-04-02")
    plan = flagged._jdf.queryExecution().executedPlan().toString()
    with_values = plan[:plan.index("Union")]  # below are the readings and a small table of their channels' chunks
    assert with_values.count("Exchange") == 1 and with_values.count("Sort [") == 1


def test_rounding_halves_to_even(spark):
    ms = [2500, 2501, 7499, 7500, 12500, 12501]
    df = spark.createDataFrame([(i, "m", t, "node17", None, None, None, None, "1")
                                for i, t in enumerate(ms)], R.CHANNEL and
                               "seq long, metric string, epoch_ms long, node string, cmp string, "
                               "occ string, id string, rate string, value string")
    got = sorted(r.t_ms for r in R.round_and_dedupe(df).collect())
    assert got == [0, 5000, 10000, 15000]  # 5000 and 10000 each keep one winner


def test_last_arrival_wins_even_if_unparsable(spark):
    df = spark.createDataFrame([(1, "m", 0, "node17", None, None, None, None, "1.5"),
                                (2, "m", 0, "node17", None, None, None, None, "n/a")],
                               "seq long, metric string, epoch_ms long, node string, cmp string, "
                               "occ string, id string, rate string, value string")
    r = R.round_and_dedupe(df).first()
    assert r.seq == 2 and r.value is None


def test_natural_order(spark):
    df = spark.createDataFrame([(m,) for m in ["DIMM10_Temp", "DIMM2_Temp", "DIMM1_Temp", "CPU", "cpu"]],
                               "metric string")
    got = [r.metric for r in df.orderBy(R.natural_key("metric"), "metric").collect()]
    assert got == ["CPU", "DIMM1_Temp", "DIMM2_Temp", "DIMM10_Temp", "cpu"]


def test_chunked_ranking_equals_plain_window(spark, sf001):
    from pyspark.sql import Window
    r = spark.read.parquet(sf001 + "/sensor_readings.parquet")
    small_chunks = R.order_series(r, chunk_ms=600_000)
    w = Window.partitionBy(*R.CHANNEL).orderBy("epoch_ms", "seq")
    plain = r.select("seq", "metric", "node", "epoch_ms", (F.row_number().over(w) - 1).cast("bigint").alias("step"))
    assert small_chunks.exceptAll(plain).count() == 0 and plain.exceptAll(small_chunks).count() == 0


def test_readings_are_deduplicated_without_sorting(spark, sf0001):
    plan = R.round_and_dedupe(Tables(spark, sf0001).sensor_readings)._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "SortAggregate" not in plan and "Sort [" not in plan


def test_days_are_found_without_the_local_time_of_each_reading(spark, sf0001):
    found = R.local_day_bounds(Tables(spark, sf0001).sensor_readings, "2024-03-30", "2024-04-01").select("day", "readings")
    plan = found._jdf.queryExecution().executedPlan().toString()
    scanned = plan[plan.rindex("HashAggregate"):]  # all that is done to each reading
    assert "epoch_ms" in scanned and "convert_timezone" not in scanned
