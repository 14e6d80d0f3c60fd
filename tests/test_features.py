"""Grid alignment, roll-ups, gap filling and the daily matrix files."""

from __future__ import annotations

import datetime as dt

import pytest
from jobscope.operators import readings as R


def test_readings_behind_those_of_a_later_day_are_late(spark):
    day = 86_400_000
    rows = spark.createDataFrame([(1, 0), (2, day), (3, 0), (4, 2 * day), (5, day), (6, None), (7, 2 * day)], "seq long, epoch_ms long")
    prompt, late = R.split_by_arrival(rows)
    assert sorted(r.seq for r in late.collect()) == [3, 5] and prompt.count() == 5


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
