"""Job admission, host expansion, monitored allocations and attribution."""

from __future__ import annotations

import datetime as dt
import math
from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from jobscope.operators import attribution as att
from jobscope.operators import jobs as J
from jobscope.operators import readings as R
from jobscope.plans import jobs as P
from tests.conftest import assert_same


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_admit_expand_monitor_match_sql(spark, which, request):
    folder = request.getfixturevalue(which)
    assert_same(P.admitted(spark, folder), P.ADMITTED_JOBS_SQL, folder)
    assert_same(P.allocations(spark, folder), P.ALLOCATIONS_SQL, folder)
    assert_same(P.monitored(spark, folder), P.MONITORED_ALLOCATIONS_SQL, folder)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_attribution_and_summary_match_sql(spark, which, request):
    folder = request.getfixturevalue(which)
    assert_same(P.attributed(spark, folder), P.ATTRIBUTED_SAMPLES_SQL, folder)
    assert_same(P.job_sensor_summary(spark, folder), P.JOB_SENSOR_SUMMARY_SQL, folder)


def test_window_and_snapshots_match_sql(spark, sf001):
    assert_same(P.jobs_started_in_window(spark, sf001), P.JOBS_STARTED_IN_WINDOW_SQL, sf001)
    got = P.merge_job_snapshots(spark, sf001)
    assert got.count() == got.select("job_id").distinct().count()
    assert_same(got, P.LATEST_SNAPSHOTS_SQL, sf001)


def test_later_snapshots_merge_into_the_table_kept(spark, sf001, tmp_path):
    jobs = spark.read.parquet(sf001 + "/job_records.parquet")
    first = jobs.agg(F.min("snapshot_day")).first()[0]
    early, late, out = (str(tmp_path / name) for name in ("early", "late", "out"))
    jobs.where(F.col("snapshot_day") == F.lit(first)).write.parquet(early + "/job_records.parquet")
    jobs.where(F.col("snapshot_day") != F.lit(first)).write.parquet(late + "/job_records.parquet")
    P.merge_job_snapshots(spark, early, out)
    for _ in range(2):  # a second run over the same days changes nothing
        assert_same(P.merge_job_snapshots(spark, late, out), P.LATEST_SNAPSHOTS_SQL, sf001)


def test_snapshots_of_earlier_days_and_without_a_day_are_merged_late(spark, sf001, tmp_path):
    jobs = spark.read.parquet(sf001 + "/job_records.parquet")
    last = jobs.agg(F.max("snapshot_day")).first()[0]
    undated = jobs.limit(1).withColumn("job_id", F.lit(-1).cast(jobs.schema["job_id"].dataType)).withColumn(
        "snapshot_day", F.lit(None).cast(jobs.schema["snapshot_day"].dataType))
    newest, whole, out = (str(tmp_path / name) for name in ("newest", "whole", "out"))
    jobs.where(F.col("snapshot_day") == F.lit(last)).write.parquet(newest + "/job_records.parquet")
    jobs.unionByName(undated).write.parquet(whole + "/job_records.parquet")
    P.merge_job_snapshots(spark, newest, out)
    for _ in range(2):
        got = P.merge_job_snapshots(spark, whole, out)
        assert got.where("job_id = -1").count() == 1
        assert_same(got.where("job_id != -1"), P.LATEST_SNAPSHOTS_SQL, sf001)


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_quantiles_lie_within_one_percent_of_the_exact_ranks(spark, which, request):
    folder = request.getfixturevalue(which)
    values = {}
    for r in P.attributed(spark, folder).where("value IS NOT NULL").select("job_id", "metric", "value").collect():
        values.setdefault((r.job_id, r.metric), []).append(r.value)
    got = {(r.job_id, r.metric): r for r in P.reading_quantiles_per_job(spark, folder).collect()}
    assert got.keys() == values.keys() and got
    for key, held in values.items():
        held.sort()
        assert got[key].n == len(held)
        for share, value in ((0.5, got[key].p50), (0.95, got[key].p95)):
            rank = math.ceil(share * len(held))
            assert bisect_left(held, value) + 1 - 0.01 * len(held) <= rank <= bisect_right(held, value) + 0.01 * len(held)


def test_host_expansion_edge_cases(spark):
    rows = [(1, "node[10,15-18]"), (2, "[node10, node15-18]"), (3, "node07"), (4, "node[5-3]"),
            (5, "node[07-09,12]")]
    df = spark.createDataFrame(rows, "job_id long, nodes string")
    from jobscope.functions.hosts import expand_host_list
    got = {r.job_id: r.ids for r in df.select("job_id", expand_host_list("nodes").alias("ids")).collect()}
    assert got[1] == [10, 15, 16, 17, 18]
    assert got[2] == [10, 15, 16, 17, 18]
    assert got[3] == [7]
    assert got[4] == []
    assert got[5] == [7, 8, 9, 12]


def test_duration_filter_edges(spark):
    base = dt.datetime(2024, 3, 30, 10, 0, 0)
    durs = [-1, 0, 8 * 3600 - 1, 8 * 3600, None]
    rows = [(i, "node17", base, None if d is None else base + dt.timedelta(seconds=d))
            for i, d in enumerate(durs)]
    df = spark.createDataFrame(rows, "job_id long, nodes string, start_time timestamp_ntz, "
                                     "end_time timestamp_ntz")
    got = sorted(r.duration_s for r in J.admit_jobs(df).collect())
    assert got == [0, 8 * 3600 - 1]


def test_skipped_hour_reads_at_winter_offset(spark):
    df = spark.createDataFrame([(1, "node17", dt.datetime(2024, 3, 31, 2, 30),
                                 dt.datetime(2024, 3, 31, 3, 30))],
                               "job_id long, nodes string, start_time timestamp_ntz, end_time timestamp_ntz")
    r = J.admit_jobs(df).select(F.unix_millis("start_ts").alias("s"), F.unix_millis("end_ts").alias("e")).first()
    assert r.s == 1711848600000  # 01:30 UTC
    assert r.e == 1711848600000  # 03:30 CEST is also 01:30 UTC


def test_interval_join_edges_and_bucket_independence(spark):
    mk = lambda s: dt.datetime(2024, 3, 30, 0, 0, s, tzinfo=dt.timezone.utc)
    allocs = spark.createDataFrame([(1, 17, mk(10), mk(20)), (2, 17, mk(15), mk(30))],
                                   "job_id long, node_id long, start_ts timestamp, end_ts timestamp")
    samples = spark.createDataFrame([(i, 17, "m", None, None, None, None, mk(s), 1.0)
                                     for i, s in enumerate([9, 10, 15, 20, 30])],
                                    "seq long, node_id long, metric string, cmp string, occ string, "
                                    "id string, rate string, ts timestamp, value double")
    for bucket in [1000, 7000, 3600 * 1000]:
        got = sorted((r.job_id, r.seq) for r in att.attribute_samples(samples, allocs, bucket).collect())
        assert got == [(1, 1), (1, 2), (2, 2), (2, 3)]


def test_bucketed_join_equals_plain_join(spark, sf001):
    from jobscope.sources.tables import Tables
    t = Tables(spark, sf001)
    comp = R.compute_readings(t.sensor_readings)
    allocs = P.monitored(spark, sf001)
    a = att.attribute_samples(comp, allocs, 3600 * 1000).select("seq", "job_id")
    b = att.attribute_samples(comp, allocs, 8 * 3600 * 1000).select("seq", "job_id")
    plain = comp.join(allocs, (comp.node_id == allocs.node_id) & (comp.ts >= allocs.start_ts)
                      & (comp.ts < allocs.end_ts)).select("seq", "job_id")
    assert a.exceptAll(plain).count() == 0 and plain.exceptAll(a).count() == 0
    assert b.exceptAll(plain).count() == 0


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_hourly_summary_matches_sql(spark, which, request):
    folder = request.getfixturevalue(which)
    got = P.job_sensor_hourly(spark, folder)
    assert_same(got, P.JOB_SENSOR_HOURLY_SQL, folder)
    totals = got.groupBy("job_id", "node_id", "metric").agg(F.sum("samples").alias("samples"))
    summary = P.job_sensor_summary(spark, folder).select("job_id", "node_id", "metric", "samples")
    assert sorted(map(tuple, totals.collect())) == sorted(map(tuple, summary.collect()))


def test_gathered_readings_are_those_of_the_interval_join(spark):
    hour = 3_600_000
    readings = spark.createDataFrame([(i, i % 2, i * hour // 4) for i in range(200)], "seq int, node_id int, ms long")
    runs = spark.createDataFrame([(j, j % 2, j * 5 * hour, (j * 5 + 7) * hour) for j in range(8)] + [(9, 1, hour, 30 * hour)],
                                 "job_id int, node_id int, a long, b long")
    events = readings.select("seq", "node_id", F.timestamp_millis("ms").alias("ts"))
    intervals = runs.select("job_id", "node_id", F.timestamp_millis("a").alias("start_ts"), F.timestamp_millis("b").alias("end_ts"))
    want = sorted((r.seq, r.job_id) for r in att.interval_join(events, intervals, ["node_id"]).collect())
    for by in (None, ["seq"]):
        got = att.gathered_join(events, intervals, ["node_id"], by)
        assert sorted((r.seq, r.job_id) for r in got.collect()) == want
    parts = att.gathered_join(events, intervals, ["node_id"]).select("job_id", F.spark_partition_id().alias("p")).distinct()
    assert parts.count() == parts.select("job_id").distinct().count()


def test_gathered_rows_get_as_many_partitions_as_they_fill(spark, monkeypatch):
    monkeypatch.setattr(att, "TASK_ROWS", 100)
    events = spark.range(60).select("id", F.lit(1).alias("node_id"), F.timestamp_seconds("id").alias("ts"))
    intervals = spark.range(20).select(F.col("id").alias("job_id"), F.lit(1).alias("node_id"), F.timestamp_seconds(F.lit(0)).alias("start_ts"),
                                       F.timestamp_seconds(F.lit(60)).alias("end_ts"))
    got = att.gathered_join(events, intervals, ["node_id"])
    assert got.count() == 1200
    assert got.rdd.getNumPartitions() == 13


def test_packed_values_are_those_attributed(spark, sf0001):
    want = P.attributed(spark, sf0001).where("value IS NOT NULL").select("job_id", "metric", "value")
    got = P.packed(spark, sf0001).select("job_id", "metric", F.explode("values").alias("value"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
