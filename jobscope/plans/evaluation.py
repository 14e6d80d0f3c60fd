"""Jobs over the classifier's scored series: labels, accuracy, errors and AUC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobscope.operators import evaluation as E
from jobscope.sources.tables import Tables


def predict_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted labels at threshold one half, and whether each is right."""
    return E.predict_labels(Tables(spark, folder).series_scores)


def accuracy_by_origin(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy per run on real, synthetic and all series."""
    return E.accuracy_by_origin(predict_labels(spark, folder))


def running_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy after each prediction, per run and origin."""
    return E.running_accuracy(predict_labels(spark, folder))


def misclassified_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Errors per run, origin and true label, zeros included."""
    return E.misclassified_counts(predict_labels(spark, folder))


def precision_recall_f1(spark: SparkSession, folder: str) -> DataFrame:
    """Precision, recall and F1 of the anomalous class per run."""
    return E.precision_recall_f1(predict_labels(spark, folder))


def roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Threshold-grid and exact AUC per run."""
    return E.roc_auc(Tables(spark, folder).series_scores)


def log_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Mean cross-entropy per run and origin."""
    return E.log_loss(Tables(spark, folder).series_scores)


# Reference SQL (DuckDB).

PREDICT_LABELS_SQL = """
SELECT score_id, run_id, origin, label, CASE WHEN score > 0.5 THEN 1 ELSE 0 END AS pred,
       (CASE WHEN score > 0.5 THEN 1 ELSE 0 END) = label AS correct
FROM series_scores WHERE score IS NOT NULL
"""

ACCURACY_BY_ORIGIN_SQL = f"""
WITH p AS ({PREDICT_LABELS_SQL}),
t AS (SELECT run_id, origin, correct FROM p UNION ALL SELECT run_id, 'all', correct FROM p)
SELECT run_id, origin, count(*) AS series, avg(CAST(correct AS DOUBLE)) AS accuracy
FROM t GROUP BY run_id, origin
"""

RUNNING_ACCURACY_SQL = f"""
WITH p AS ({PREDICT_LABELS_SQL})
SELECT score_id, run_id, origin,
       row_number() OVER w AS n,
       sum(CAST(correct AS BIGINT)) OVER w / row_number() OVER w AS running_acc
FROM p WINDOW w AS (PARTITION BY run_id, origin ORDER BY score_id
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

MISCLASSIFIED_COUNTS_SQL = f"""
WITH p AS ({PREDICT_LABELS_SQL}),
g AS (SELECT DISTINCT run_id, origin FROM p),
l AS (SELECT unnest([0, 1]) AS label)
SELECT g.run_id, g.origin, l.label,
       (SELECT count(*) FROM p WHERE p.run_id = g.run_id AND p.origin = g.origin
                                 AND p.label = l.label) AS series,
       (SELECT count(*) FROM p WHERE p.run_id = g.run_id AND p.origin = g.origin
                                 AND p.label = l.label AND p.pred <> p.label) AS errors
FROM g, l
"""

PRECISION_RECALL_F1_SQL = f"""
WITH p AS ({PREDICT_LABELS_SQL}),
c AS (SELECT run_id, count(*) FILTER (WHERE pred = 1 AND label = 1) AS tp,
             count(*) FILTER (WHERE pred = 1 AND label = 0) AS fp,
             count(*) FILTER (WHERE pred = 0 AND label = 1) AS fn FROM p GROUP BY run_id),
r AS (SELECT *, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0.0 END AS precision,
                CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0.0 END AS recall FROM c)
SELECT *, CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall)
               ELSE 0.0 END AS f1 FROM r
"""

ROC_AUC_SQL = """
WITH s AS (SELECT run_id, score, label FROM series_scores WHERE score IS NOT NULL),
c AS (SELECT run_id, count(*) FILTER (WHERE label = 1) AS positives,
             count(*) FILTER (WHERE label = 0) AS negatives FROM s GROUP BY run_id
      HAVING positives > 0 AND negatives > 0),
th AS (SELECT 0 AS j, -1e-7 AS t UNION ALL SELECT i, i / 199.0 FROM range(1, 199) r(i)
       UNION ALL SELECT 199, 1 + 1e-7),
pts AS (SELECT c.run_id, th.j,
               (SELECT count(*) FROM s WHERE s.run_id = c.run_id AND s.label = 1 AND s.score > th.t)
                 / c.positives AS tpr,
               (SELECT count(*) FROM s WHERE s.run_id = c.run_id AND s.label = 0 AND s.score > th.t)
                 / c.negatives AS fpr
        FROM c, th),
trap AS (SELECT run_id, sum((fpr - nf) * (tpr + nt) / 2) AS auc_200 FROM (
           SELECT run_id, j, tpr, fpr, lead(tpr) OVER w AS nt, lead(fpr) OVER w AS nf
           FROM pts WINDOW w AS (PARTITION BY run_id ORDER BY j)) WHERE nt IS NOT NULL
         GROUP BY run_id),
pairs AS (SELECT a.run_id, sum(CASE WHEN a.score > b.score THEN 1.0 WHEN a.score = b.score
                                    THEN 0.5 ELSE 0.0 END) AS wins
          FROM s a JOIN s b ON a.run_id = b.run_id AND a.label = 1 AND b.label = 0
          GROUP BY a.run_id)
SELECT c.run_id, c.positives, c.negatives, trap.auc_200,
       pairs.wins / (c.positives * c.negatives) AS auc_exact
FROM c JOIN trap USING (run_id) JOIN pairs USING (run_id)
"""

LOG_LOSS_SQL = """
WITH s AS (SELECT run_id, origin, CAST(label AS DOUBLE) AS y,
                  least(greatest(score, 1e-7), 1 - 1e-7) AS p
           FROM series_scores WHERE score IS NOT NULL)
SELECT run_id, origin, count(*) AS series, avg(-(y * ln(p) + (1 - y) * ln(1 - p))) AS loss
FROM s GROUP BY run_id, origin
"""
