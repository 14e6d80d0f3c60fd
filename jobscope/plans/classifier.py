"""Classifier jobs: train on labelled sequences, score series, run the
classification study and the oversampler check, and score job telemetry.

Sequences are parsed, cut to the first 18 features and z-scored per series
before they reach the model. Training, scoring and all metrics run on Spark
(:mod:`jobscope.models.training`); only weight vectors and metric values
pass through the driver.
"""

from __future__ import annotations

import hashlib
import os
import time
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from jobscope.models import training as TR
from jobscope.operators import datasets as D
from jobscope.operators import evaluation as E
from jobscope.operators import oversample as O
from jobscope.operators import sequences as S
from jobscope.operators.assemble import assemble_sequences as assemble_job_sequences
from jobscope.operators.common import ranked
from jobscope.operators.history import curve_lengths, mean_curves, read_history
from jobscope.plans import sequences as SP
from jobscope.plans.jobs import label_jobs, monitored
from jobscope.plans.series import catalog
from jobscope.session import checkpoint_root, run_folder, shared_folder, ship_package
from jobscope.sources.tables import Tables

EPOCHS = 40
CHECK_EPOCHS = 30
ANOMALY_TARGET = 500
TRAINING_ANOMALIES = 400
CHECK_HEAD, CHECK_TAIL, CHECK_SYNTHETIC = 66, 22, 44


def prepared(seqs: DataFrame) -> DataFrame:
    """First 18 features of each step, z-scored per series and feature."""
    return S.take_dims(seqs, SP.FEATURES).withColumn("points", S.standardize_points(F.col("points")))


def _keyed(df: DataFrame, prefix: str, id_col: str) -> DataFrame:
    return df.withColumn("key", F.concat(F.lit(prefix), F.col(id_col).cast("string")))


def capped_split(seqs: DataFrame, seed: int = SP.SEED) -> DataFrame:
    """The series kept of ``seqs``, with their stratified train/test assignment.

    Splitting reads the kept series several times, so these are written as a checkpoint.
    """
    checkpoint_root(seqs.sparkSession)
    capped = D.shuffle_and_cap(seqs, SP.CAP_PER_LABEL, seed).withColumn("origin", F.lit("real")).checkpoint()
    return D.split_fraction(capped, ["label", "origin"], ["rank"], SP.TRAIN_FRACTION)


def real_split(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed sequences with their stratified train/test assignment."""
    return capped_split(SP.parsed_sequences(spark, folder, once=True)[0])


def train_real(spark: SparkSession, folder: str, epochs: int = EPOCHS):
    split = _keyed(prepared(real_split(spark, folder)), "R", "row_no")
    return TR.fit(split.where("split = 'train'"), split.where("split = 'test'"), epochs=epochs,
                  seed=SP.SEED)


def model_folder(spark: SparkSession, folder: str) -> str:
    """Where the model trained on the tables of ``folder`` is kept, under the
    shared checkpoint folder, so later jobs can score with it."""
    key = hashlib.sha1(os.path.abspath(folder).encode()).hexdigest()[:16]
    return shared_folder(spark, "models", key)


def _run_id() -> int:
    """A new id, higher than those of earlier runs: the time in microseconds."""
    return time.time_ns() // 1000


def trained_weights(spark: SparkSession, folder: str, epochs: int = EPOCHS):
    """The latest model saved for ``folder`` if there is one, else a newly
    trained and saved one."""
    path = model_folder(spark, folder)
    try:
        return TR.load_weights(spark, path)
    except (AnalysisException, AttributeError):
        weights, history = train_real(spark, folder, epochs)
        TR.save_run(spark, weights, history, _run_id(), path)
        return weights


def fit_sequence_classifier(spark: SparkSession, folder: str, epochs: int = EPOCHS,
                            out: str | None = None) -> DataFrame:
    """Train on the stratified split, save the weights, append the history
    line, and return the per-epoch metrics. Without ``out`` they go to the model
    folder of ``folder``, whose latest run the scoring jobs use."""
    weights, history = train_real(spark, folder, epochs)
    TR.save_run(spark, weights, history, _run_id(), out or model_folder(spark, folder))
    return TR.history_frame(spark, history)


def score_sequences(spark: SparkSession, folder: str, epochs: int = EPOCHS) -> DataFrame:
    """Score every parsed sequence with the current model of ``folder``
    (trained on the stratified split first if there is none yet)."""
    weights = trained_weights(spark, folder, epochs)
    seqs = _keyed(prepared(SP.sequences_of(spark, folder)), "", "row_no")
    scored = TR.score(seqs, weights)
    return scored.select(F.col("key").cast("bigint").alias("row_no"), "label",
                         F.col("prob").alias("score"))


def _synthetic(donors: DataFrame, n: int, number: int, label: int = 1, seed: int = SP.SEED) -> DataFrame:
    """``n`` synthetic series of ``label`` from prepared donors, none of them empty.

    Smoothing leaves nothing of very short series, so more are drawn until there
    are enough; only if all donors are that short are there fewer. ``number`` (0
    or 1) tells the ids and draws of two such sets apart.
    """
    for draws in (n, 2 * n, 8 * n):
        series = O.oversample(donors, draws, SP.WINDOW_SIZE, SP.LENGTH_JITTER, SP.WARP_SD, SP.JITTER_RADIUS,
                              SP.SMOOTHING, seed + number, label=label).where(F.col("steps") > 0)
        kept = series.orderBy("synthetic_id").limit(n).checkpoint()
        if kept.count() == n:
            break
    return (_keyed(kept.withColumn("id", F.col("synthetic_id") * 2 + number), "S", "id")
            .withColumn("origin", F.lit("synthetic")))


def run_study(spark: SparkSession, folder: str, epochs: int, out: str, seed: int = SP.SEED) -> tuple:
    """One run of the classification study: weights and history. Its tables are written under ``out``.

    ``seed`` decides shuffle, split, synthetic series and training. Synthetic
    anomalies for training are made from training series alone, and those for
    testing from test series, so nothing tested was seen in training.
    """
    good = SP.read_sequences_with_quarantine(spark, folder, out, once=True)
    real = prepared(capped_split(good, seed)).persist()
    donors = real.where((F.col("label") == 1) & (F.col("steps") > 0))
    found = {r["split"]: r["count"] for r in donors.groupBy("split").count().collect()}
    needed = max(0, ANOMALY_TARGET - real.where("label = 1").count())
    trained = round(needed * (SP.TRAIN_FRACTION if len(found) == 2 else "train" in found))
    mixed = _keyed(real, "R", "row_no").select("key", "label", "origin", "split", "points")
    for number, (split, n) in enumerate({"train": trained, "test": needed - trained}.items()):
        if n and split in found:
            mixed = mixed.unionByName(_synthetic(donors.where(F.col("split") == split), n, number, seed=seed).select(
                "key", "label", "origin", F.lit(split).alias("split"), "points"))
    mixed = mixed.persist()
    mixed.select("key", "label", "origin", "split").write.mode("overwrite").parquet(
        os.path.join(out, "split"))
    (mixed.groupBy("split", "label", "origin").agg(F.count(F.lit(1)).alias("series"))
     .write.mode("overwrite").parquet(os.path.join(out, "class_counts")))
    weights, history = TR.fit(mixed.where("split = 'train'"), mixed.where("split = 'test'"),
                              epochs=epochs, seed=seed)
    mixed.unpersist()
    real.unpersist()
    return weights, history


def classification_experiment(spark: SparkSession, folder: str, epochs: int = EPOCHS,
                              out: str | None = None) -> DataFrame:
    """The classification study end to end, writing each step's table, the model and its history under ``out``."""
    out = out or run_folder(spark, "experiment")
    weights, history = run_study(spark, folder, epochs, out)
    TR.save_run(spark, weights, history, _run_id(), out)
    return TR.history_frame(spark, history)


def repeated_classification_study(spark: SparkSession, folder: str, runs: int = 3, epochs: int = EPOCHS,
                                  out: str | None = None) -> DataFrame:
    """Repeat the study with fresh shuffles, and report how the training curves vary between the runs.

    Each run has a new id, which is also its seed. Models and histories are
    added to those in ``out``, by default the model folder of ``folder``, whose
    latest run the scoring jobs use. Runs are trained side by side, since a single one
    leaves most of a cluster idle; they are saved once all have ended.
    """
    out = out or model_folder(spark, folder)
    first = _run_id()
    ids = range(first, first + runs)
    ship_package(spark)
    with ThreadPoolExecutor(runs) as pool:
        studies = [pool.submit(inheritable_thread_target(spark)(run_study), spark, folder, epochs,
                               run_folder(spark, "experiment"), run) for run in ids]
        for run, study in zip(ids, studies):
            TR.save_run(spark, *study.result(), run, out)
    lines = spark.read.parquet(f"{out}/history").where(F.col("line_no").isin(*ids))
    history = read_history(lines)
    spread = history.groupBy("metric", "epoch").agg(F.min("value").alias("min_value"), F.max("value").alias("max_value"))
    mean = F.least(F.greatest("value", "min_value"), "max_value")  # a sum of equal values may round away from them
    return (mean_curves(history, curve_lengths(lines)).join(spread, ["metric", "epoch"])
            .select("metric", "epoch", F.col("runs").cast("long").alias("runs"),
                    F.when(F.col("value").isNotNull(), mean).alias("mean_value"), "min_value", "max_value"))


def oversampling_validation(spark: SparkSession, folder: str, epochs: int = CHECK_EPOCHS,
                            out: str | None = None) -> DataFrame:
    """Train on real series only and compare accuracy on real and synthetic
    test series; scores, running accuracy and errors per label are written too.

    Series are standardised first, so the synthetic ones are made from what the
    model sees of the real ones.
    """
    out = out or run_folder(spark, "oversampling-check")
    capped = D.shuffle_and_cap(prepared(SP.sequences_of(spark, folder)), SP.CAP_PER_LABEL, SP.SEED)
    split = _keyed(D.head_tail_split(capped, CHECK_HEAD, CHECK_TAIL), "R", "row_no").persist()
    train = split.where("split = 'train'")
    columns = ["key", "label", "origin", "score_id", "points"]
    tests = (split.where("split = 'test'").withColumn("origin", F.lit("real"))
             .withColumn("score_id", F.col("row_no") * 2).select(*columns))
    for label in (0, 1):
        donors = train.where((F.col("label") == label) & (F.col("steps") > 0))
        if donors.limit(1).count():
            tests = tests.unionByName(_synthetic(donors, CHECK_SYNTHETIC, label, label)
                                      .withColumn("score_id", F.col("id") * 2 + 1).select(*columns))
    weights, _ = TR.fit(train, None, epochs=epochs, seed=SP.SEED)
    scores = os.path.join(out, "scores")
    (TR.score(tests, weights, keep=("origin", "score_id"))
     .select(F.lit(0).cast("bigint").alias("run_id"), "score_id", "origin", "label", F.col("prob").alias("score"))
     .write.mode("overwrite").parquet(scores))
    split.unpersist()
    predicted = E.predict_labels(spark.read.parquet(scores))
    E.running_accuracy(predicted).write.mode("overwrite").parquet(os.path.join(out, "running_accuracy"))
    E.misclassified_counts(predicted).write.mode("overwrite").parquet(os.path.join(out, "misclassified"))
    return E.accuracy_by_origin(predicted).select("origin", "series", "accuracy")


def beginnings(seqs: DataFrame, percents: range = range(10, 101, 10)) -> DataFrame:
    """Each series cut after the first ``percent`` of its steps, rounded up, and standardised over those alone."""
    cut = seqs.withColumn("percent", F.explode(F.lit(list(percents))))
    steps = F.ceil(F.col("percent") * F.size("points") / F.lit(100)).cast("int")
    return prepared(cut.withColumn("points", F.slice("points", F.lit(1), steps)))


def detection_delay(spark: SparkSession, folder: str, epochs: int = EPOCHS, out: str | None = None) -> DataFrame:
    """How early in a run does the classifier recognise an anomalous job?

    The model is trained on whole series of the stratified split. ``scores`` under
    ``out`` holds every test series' score at each percentage of its length.
    """
    split = real_split(spark, folder).persist()
    weights, _ = TR.fit(_keyed(prepared(split.where("split = 'train'")), "R", "row_no"), None, epochs=epochs, seed=SP.SEED)
    tests = _keyed(beginnings(TR.dealt_out(split.where("split = 'test'"), "row_no")), "R", "row_no")
    path = os.path.join(out or run_folder(spark, "detection-delay"), "scores")
    (TR.score(tests, weights, keep=("row_no", "percent")).select("row_no", "percent", "label", F.col("prob").alias("score"))
     .write.mode("overwrite").parquet(path))
    split.unpersist()
    return E.detection_quality(spark.read.parquet(path).withColumnRenamed("percent", "run_id")).withColumnRenamed("run_id", "percent")


def synthetic_data_benefit(spark: SparkSession, folder: str, epochs: int = EPOCHS, out: str | None = None) -> DataFrame:
    """Do synthetic anomalies in the training data help to recognise real ones not seen before?

    Two models are trained side by side with one seed: on the real training series
    alone, and with synthetic anomalies made from these, up to ``TRAINING_ANOMALIES`` in all.
    ``scores`` under ``out`` holds both models' scores of every test series.
    """
    columns = ["key", "label", "points"]
    split = _keyed(prepared(real_split(spark, folder)), "R", "row_no").persist()
    train, tests = (split.where(F.col("split") == part) for part in ("train", "test"))
    tests = TR.dealt_out(tests, "row_no")
    anomalies = train.where(F.col("label") == 1)
    donors = anomalies.where(F.col("steps") > 0)
    missing = max(0, TRAINING_ANOMALIES - anomalies.count()) if donors.limit(1).count() else 0
    mixed = train.select(*columns)
    if missing:
        mixed = mixed.unionByName(_synthetic(donors, missing, 0).select(*columns))
    path = os.path.join(out or run_folder(spark, "synthetic-benefit"), "scores")
    sets = {"real": train.select(*columns), "mixed": mixed.persist()}
    ship_package(spark)
    with ThreadPoolExecutor(len(sets)) as pool:
        fits = {name: pool.submit(inheritable_thread_target(spark)(TR.fit), rows, None, epochs=epochs, seed=SP.SEED)
                for name, rows in sets.items()}
        for name, fit in fits.items():
            (TR.score(tests, fit.result()[0], keep=("row_no",)).select("row_no", F.lit(name).alias("run_id"), "label", F.col("prob").alias("score"))
             .write.mode("append").parquet(path))
    counts = [(name, rows.where("label = 0").count(), rows.where("label = 1").count()) for name, rows in sets.items()]
    real = counts[0][2]
    trained = spark.createDataFrame([(*c, c[2] - real) for c in counts],
                                    "run_id string, train_normal long, train_anomalous long, synthetic long")
    sets["mixed"].unpersist()
    split.unpersist()
    tested = E.detection_quality(spark.read.parquet(path))
    return trained.join(tested, "run_id", "left").select(
        F.col("run_id").alias("training"), "train_normal", "train_anomalous", "synthetic",
        F.coalesce(F.col("series") - F.col("anomalies"), F.lit(0)).alias("test_normal"),
        F.coalesce("anomalies", F.lit(0)).alias("test_anomalous"), "auc", "recall", "false_alarms")


def assemble_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """One standardised sequence per labelled job and node from its telemetry."""
    t = Tables(spark, folder)
    return assemble_job_sequences(t.sensor_readings, catalog(spark, folder), monitored(spark, folder),
                                  label_jobs(spark, folder).select("job_id", "label"), SP.FEATURES)


def job_anomaly_scores(spark: SparkSession, folder: str, epochs: int = EPOCHS) -> DataFrame:
    """Score each admitted job's telemetry with the current model of
    ``folder`` (trained on the labelled sequences); a job's score is its
    highest node score, and jobs are ranked by it (rank 1 is the most
    anomalous)."""
    checkpoint_root(spark)
    weights = trained_weights(spark, folder, epochs)
    seqs = assemble_sequences(spark, folder).withColumn(
        "key", F.concat_ws(":", F.col("job_id").cast("string"), F.col("node_id").cast("string")))
    per_job = TR.score(seqs, weights, keep=("job_id", "node_id")).groupBy("job_id").agg(
        F.first("label").alias("label"), F.count(F.lit(1)).alias("nodes"),
        F.max("prob").alias("score"), F.max_by("node_id", "prob").alias("top_node")).checkpoint()  # ranking reads it twice
    ranked_jobs = ranked(per_job.withColumn("_all", F.lit(0)), ["_all"],
                         [F.col("score").desc_nulls_last(), F.col("job_id")],
                         F.coalesce(-E.score_range("score"), F.lit(1 << 62)), name="rank")
    return ranked_jobs.select("job_id", "label", "nodes", "top_node", "score",
                              (F.col("rank") + 1).cast("int").alias("rank"))
