"""Training-history parsing and averaging, and the anomalous-job log."""

from __future__ import annotations

import pytest

from jobscope.operators import history as H
from jobscope.plans import history as P
from jobscope.plans import jobs as J
from tests.conftest import assert_same

CASES = [
    (P.read_history, P.READ_HISTORY_SQL),
    (P.mean_history_curves, P.MEAN_HISTORY_CURVES_SQL),
    (P.final_metrics, P.FINAL_METRICS_SQL),
    (P.training_history_summary, P.TRAINING_HISTORY_SUMMARY_SQL),
    (J.read_job_log, J.READ_JOB_LOG_SQL),
    (J.label_jobs, J.LABEL_JOBS_SQL),
]


@pytest.mark.parametrize("which", ["sf01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), sql, folder)


def test_bad_lines_are_skipped_whole(spark):
    good = "|".join(["[0.5, NaN, 1e-3]"] * 12)
    lines = [(1, good), (2, "|".join(["[0.5]"] * 11)), (3, good.replace("1e-3", "abc")),
             (4, good + "|[1]"), (5, "|".join(["[]"] * 12))]
    df = spark.createDataFrame(lines, "line_no bigint, line string")
    ok = {r.line_no: r.ok for r in H.parse_history(df).collect()}
    assert ok == {1: True, 2: False, 3: False, 4: True, 5: True}
    rows = H.read_history(df).where("run_id = 1 AND metric = 'acc'").orderBy("epoch").collect()
    assert [(r.epoch, r.value) for r in rows] == [(1, 0.5), (2, None), (3, 1e-3)]


def test_a_run_without_epochs_leaves_no_mean(spark):
    full = "|".join(["[0.5,0.6]"] * 12)
    lines = spark.createDataFrame([(1, full), (2, "|".join(["[]"] * 12))], "line_no long, line string")
    assert H.mean_curves(H.read_history(lines), H.curve_lengths(lines)).count() == 0
    assert {r.runs for r in H.history_summary(lines).collect()} == {2}
    assert H.mean_curves(H.read_history(lines.limit(1)), H.curve_lengths(lines.limit(1))).count() == 24
