"""Training histories: parse each run's curves, average them across runs.

A history line holds one JSON array per metric, separated by ``|``. Parsing
is a column expression (split, pattern check, cast), so it runs inside the
scan's code-generated stage; averaging is a grouped aggregate per metric and
epoch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The twelve curves of a history line, in the order they are written.
HISTORY_METRICS = ["acc", "loss", "auc", "precision", "recall", "fscore",
                   "val_acc", "val_loss", "val_auc", "val_precision", "val_recall", "val_fscore"]

#: Curves where smaller is better.
LOWER_IS_BETTER = ["loss", "val_loss"]

_NUMBER = r"(-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?|NaN|-?Infinity)"
#: A JSON array of numbers; ``NaN`` and infinities are allowed as number tokens.
NUMBER_ARRAY_PATTERN = rf"^\s*\[\s*({_NUMBER}(\s*,\s*{_NUMBER})*)?\s*\]\s*$"


def _parse_array(field):
    body = F.regexp_replace(F.trim(field), r"^\[|\]$", "")
    items = F.when(F.trim(body) == "", F.array().cast("array<string>")).otherwise(F.split(body, ","))
    return F.transform(items, lambda x: F.when(F.trim(x) != "NaN", F.trim(x).cast("double")))


def parse_history(lines: DataFrame, metrics: list[str] | None = None) -> DataFrame:
    """Add ``ok`` and ``curves`` (one array per metric) to each history line.

    A line is ``ok`` when it has at least ``len(metrics)`` fields and each of
    the first ``len(metrics)`` is a JSON array of numbers. ``NaN`` becomes NULL.
    """
    metrics = metrics or HISTORY_METRICS
    fields = F.split(F.col("line"), r"\|")
    ok = F.size(fields) >= len(metrics)
    for i in range(len(metrics)):
        ok = ok & F.coalesce(F.get(fields, i).rlike(NUMBER_ARRAY_PATTERN), F.lit(False))
    curves = F.array(*[F.struct(F.lit(m).alias("metric"), _parse_array(F.get(fields, i)).alias("values"))
                       for i, m in enumerate(metrics)])
    return lines.select("line_no", ok.alias("ok"), F.when(ok, curves).alias("curves"))


def read_history(lines: DataFrame, metrics: list[str] | None = None) -> DataFrame:
    """One row per run (``line_no``), metric and epoch (from 1) of the parsed lines."""
    parsed = parse_history(lines, metrics).where("ok")
    per_metric = parsed.select(F.col("line_no").alias("run_id"), F.inline("curves"))
    return per_metric.select("run_id", "metric",
                             F.posexplode("values").alias("pos", "value")).select(
        "run_id", "metric", (F.col("pos") + 1).cast("int").alias("epoch"), "value")


def curve_lengths(lines: DataFrame, metrics: list[str] | None = None) -> DataFrame:
    """``run_id, metric, n``: epochs of every curve of the parsed lines, empty ones included."""
    parsed = parse_history(lines, metrics).where("ok").select(F.col("line_no").alias("run_id"), F.inline("curves"))
    return parsed.select("run_id", "metric", F.size("values").alias("n"))


def mean_curves(history: DataFrame, lengths: DataFrame | None = None) -> DataFrame:
    """Mean of each metric per epoch over runs, cut to the shortest run.

    The cut is the fewest epochs of any run and metric. ``lengths`` (see
    :func:`curve_lengths`) also tells of runs without epochs, which have no row
    in ``history`` and leave nothing to average. A NULL at an epoch in any run
    makes that epoch's mean NULL.
    """
    if lengths is None:
        lengths = history.groupBy("run_id", "metric").agg(F.max("epoch").alias("n"))
    cut = lengths.agg(F.min("n").alias("cut"), F.countDistinct("run_id").alias("runs"))
    kept = history.join(F.broadcast(cut), F.col("epoch") <= F.col("cut"))
    return kept.groupBy("metric", "epoch").agg(
        F.first("runs").alias("runs"),
        F.when(F.count("value") == F.count(F.lit(1)), F.avg("value")).alias("value"))


def final_points(curves: DataFrame) -> DataFrame:
    """The last epoch of each mean curve and its value."""
    return curves.groupBy("metric").agg(F.max_by(F.struct("epoch", "value"), "epoch").alias("_p")) \
        .select("metric", "_p.epoch", "_p.value")


def history_summary(lines: DataFrame, metrics: list[str] | None = None) -> DataFrame:
    """Per metric: parsed runs, skipped lines, epochs, final and best mean value."""
    metrics = metrics or HISTORY_METRICS
    parsed = parse_history(lines, metrics)
    tally = parsed.agg(F.count(F.when(F.col("ok"), 1)).alias("runs"),
                       F.count(F.when(~F.col("ok"), 1)).alias("skipped"))
    curves = mean_curves(read_history(lines, metrics), curve_lengths(lines, metrics))
    lower = F.col("metric").isin(LOWER_IS_BETTER)
    per = curves.groupBy("metric").agg(
        F.max("epoch").cast("int").alias("epochs"),
        F.max_by("value", "epoch").alias("final_value"),
        F.when(F.first(lower), F.min("value")).otherwise(F.max("value")).alias("best_value"))
    names = lines.sparkSession.createDataFrame([(m, 1) for m in metrics], "metric string, _k int")
    return (names.join(F.broadcast(tally.withColumn("_k", F.lit(1))), "_k").join(per, "metric", "left")
            .select("metric", "runs", "skipped", "epochs", "final_value", "best_value"))
