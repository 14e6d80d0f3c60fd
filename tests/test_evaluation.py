"""Classifier score metrics against DuckDB, and a worked example."""

from __future__ import annotations

import pytest
from jobscope.plans import evaluation as P
from tests.conftest import assert_same

CASES = [
    (P.predict_labels, P.PREDICT_LABELS_SQL),
    (P.accuracy_by_origin, P.ACCURACY_BY_ORIGIN_SQL),
    (P.running_accuracy, P.RUNNING_ACCURACY_SQL),
    (P.misclassified_counts, P.MISCLASSIFIED_COUNTS_SQL),
    (P.precision_recall_f1, P.PRECISION_RECALL_F1_SQL),
    (P.roc_auc, P.ROC_AUC_SQL),
    (P.log_loss, P.LOG_LOSS_SQL),
]


@pytest.mark.parametrize("which", ["sf01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), sql, folder)
