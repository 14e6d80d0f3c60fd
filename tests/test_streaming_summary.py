"""The table that the streaming summary keeps up to date."""

from __future__ import annotations

from jobscope.streaming import attribution as ST


def test_batches_replace_their_keys_and_two_versions_stay(spark, tmp_path):
    table = str(tmp_path / "summary")
    write = ST.upsert_summary(table)
    batches = [(0, [(1, 1)]), (1, [(2, 1)]), (1, [(2, 1)]), (2, [(1, 5), (3, 1)]), (3, [(3, 4)]), (3, [(3, 4)])]
    for number, rows in batches:  # batches 1 and 3 are replayed
        write(spark.createDataFrame([(j, 1, "m", n) for j, n in rows],
                                    "job_id long, node_id long, metric string, samples long"), number)
    got = {r.job_id: r.samples for r in ST.latest_summary(spark, table).collect()}
    assert got == {1: 5, 2: 1, 3: 4}
    assert {r.version for r in spark.read.parquet(table).select("version").distinct().collect()} == {2, 3}
