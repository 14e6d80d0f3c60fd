"""Catalog flattening and the catalog-driven filters."""

from __future__ import annotations

import json

import pytest

from jobscope.operators import catalog as C


def test_all_four_entry_kinds(spark):
    entries = [
        ("Temp", 0, {"node": 1, "fltr": [{"core": [{"1": ["0", "1"]}]}, {"mem": [{"1": ["0"]}]}]}),
        ("power", 0, {"node": 1, "ts": "1s"}),
        ("Volts", 0, {"node": ["psu-1", "psu-2"]}),
        ("Flow", 0, {"node": "cooler-1"}),
        ("Fan", 0, {"node": 1}),
        ("Fan2", 1, {"node": "2"}),
    ]
    df = spark.createDataFrame([(m, p, json.dumps(e)) for m, p, e in entries],
                               "metric string, node_pos int, entry string")
    got = {tuple(r) for r in C.read_catalog(df).collect()}
    assert got == {
        ("Temp", 1, "tagged", "core", "1", "0", None, None, None),
        ("Temp", 1, "tagged", "core", "1", "1", None, None, None),
        ("Temp", 1, "tagged", "mem", "1", "0", None, None, None),
        ("power", 1, "power", None, None, None, "1s", None, None),
        ("Volts", 1, "pair", None, None, None, None, "psu-1", "A"),
        ("Volts", 1, "pair", None, None, None, None, "psu-2", "B"),
        ("Flow", 1, "single", None, None, None, None, "cooler-1", None),
        ("Fan", 1, "single", None, None, None, None, None, None),
        ("Fan2", 2, "single", None, None, None, None, None, None),
    }
    names = {r.feature: (r.parsed_metric, r.parsed_cmp) for r in C.name_features(C.read_catalog(df)).collect()}
    assert names["Temp#CMP_core#OCC_1#ID_0"] == ("Temp", "core")
    assert names["Volts#LITEON_B"] == ("Volts", None)
    assert names["Fan"] == ("Fan", None)
