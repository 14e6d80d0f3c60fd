"""The catalog found in the readings: against SQL, read back, and on readings made up for the test."""

from __future__ import annotations

import pytest

from jobscope.operators import discovery as D
from jobscope.operators.catalog import read_catalog


def test_kinds_rates_and_devices(spark):
    rows = [("load", "node01", "0", "1", "2", None), ("load", "node1", "0", "1", "2", None),
            ("load", "node01", None, None, None, None),  # a tagged metric: its untagged readings are no channel
            ("load", "node02", "0", None, None, None),  # half tagged: none either, but the node reports
            *[("power", "node01", None, None, None, r) for r in ("1s", "1ms", "1ms")],
            *[("power", "node02", None, None, None, r) for r in ("b", "a")],
            ("flow", "asetek-1", "x", None, None, None), ("flow", "asetek-2", None, None, None, None),
            ("volt", "liteon-2", None, None, None, None), ("volt", "liteon-1", None, None, None, None),
            ("volt", "node02", None, None, None, None), ("fan", "rack", None, None, None, None)]
    readings = spark.createDataFrame(rows, "metric string, node string, cmp string, occ string, id string, rate string")
    catalog = spark.createDataFrame([("power", 0, '{"node": 1, "ts": "1s"}'), ("gone", 0, '{"node": 1}')],
                                    "metric string, node_pos int, entry string")
    found = D.find_channels(D.count_channels(readings), read_catalog(catalog))
    none = (None, None, None)
    expected = {("load", 1, "tagged", "0", "1", "2", None, None, 2), ("power", 1, "power", *none, "1s", None, 1),
                ("power", 2, "power", *none, "a", None, 1), ("flow", 1, "single", *none, None, "asetek-1", 1),
                ("flow", 2, "single", *none, None, "asetek-1", 1),
                *[("volt", n, "pair", *none, None, f"liteon-{k}", 1) for n in (1, 2) for k in (1, 2)]}
    assert {tuple(r) for r in found.collect()} == expected
    status = {(r.metric, r.node_id): r.status for r in D.compare_with_catalog(found, read_catalog(catalog)).collect()}
    assert status["power", 1] == "both" and status["gone", 1] == "listed" and status["flow", 2] == "found"
    assert D.find_channels(D.count_channels(readings.limit(0)), read_catalog(catalog)).count() == 0
