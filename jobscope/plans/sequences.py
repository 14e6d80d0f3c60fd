"""Jobs over the labelled sequences: parsing, reshaping, dataset building and
oversampling. Each reads the sequence tables of a folder and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobscope.functions.draws import normal_sql, uniform_sql
from jobscope.operators import datasets as D
from jobscope.operators import oversample as O
from jobscope.operators import sequences as S
from jobscope.session import run_folder
from jobscope.sources.tables import Tables, read_sequences_csv

#: Parameters of the dataset and oversampling jobs.
SEED = 42
FEATURES = 18
WINDOW_SIZE = 60
CAP_PER_LABEL = 2500
TRAIN_FRACTION = 0.8
SYNTHETIC_SERIES = 100
LENGTH_JITTER = 8.0
WARP_SD = 3.33
JITTER_RADIUS = 0.01
SMOOTHING = 3


def parsed_sequences(spark: SparkSession, folder: str, once: bool = False) -> tuple[DataFrame, DataFrame]:
    return S.read_sequences(Tables(spark, folder).labelled_sequences, FEATURES, once)


def sequences_of(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled sequences parsed into matrices; rows that fail are left out."""
    return parsed_sequences(spark, folder)[0]


def read_sequences_with_quarantine(spark: SparkSession, folder: str, out: str | None = None,
                                   once: bool = False) -> DataFrame:
    """Parse the sequences and write the rows that fail, with their reason, to
    ``<out>/quarantine``; return the parsed sequences."""
    good, bad = parsed_sequences(spark, folder, once)
    out = out or run_folder(spark, "sequences")
    bad.write.mode("overwrite").parquet(os.path.join(out, "quarantine"))
    return good


def read_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the labelled sequences, quarantining rows that fail with their
    reason under a new run folder, and return the parsed sequences."""
    return read_sequences_with_quarantine(spark, folder)


def read_sequence_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Sequences in the wrapped ``(label, matrix)`` text form."""
    return S.read_sequence_lines(Tables(spark, folder).sequence_lines)


def import_sequence_files(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """One data set from text files of ``label|matrix`` lines, each series once under a lasting identity.

    Lines that are no series are written to ``<out>/rejected`` with the reason;
    ``out`` is a new run folder by default.
    """
    series, rejected = S.import_lines(spark.read.text(path), min_width=FEATURES)
    rejected.write.parquet(os.path.join(out or run_folder(spark, "imported-sequences"), "rejected"))
    return series


def read_delimited_sequences(spark: SparkSession, path: str) -> DataFrame:
    """Parse labelled sequences stored as pipe-separated text files."""
    return S.read_sequences(read_sequences_csv(spark, path), FEATURES)[0]


def take_first_features(spark: SparkSession, folder: str) -> DataFrame:
    """The first 18 features of every step."""
    return S.take_dims(sequences_of(spark, folder), FEATURES).select("row_no", "label", "steps", "points")


def standardize_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Each series z-scored feature by feature over its own steps, in long form."""
    seqs = S.take_dims(sequences_of(spark, folder), FEATURES)
    return S.standardize_sequences(seqs)


def length_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Series per label and 60-step length bucket, empty buckets included."""
    return S.length_histogram(sequences_of(spark, folder), WINDOW_SIZE)


def rank_by_length(spark: SparkSession, folder: str) -> DataFrame:
    """Position of each series by length within its label and bucket."""
    return S.rank_by_length(sequences_of(spark, folder), WINDOW_SIZE).select(
        "row_no", "label", "bucket", "steps", "pos", "bucket_longest")


def sequence_centroids(spark: SparkSession, folder: str) -> DataFrame:
    """Mean point of each series."""
    return S.centroids(sequences_of(spark, folder))


def moving_average(spark: SparkSession, folder: str) -> DataFrame:
    """Trailing three-step moving average of each series, in long form."""
    return S.moving_average(sequences_of(spark, folder), SMOOTHING)


def accumulate_deltas(spark: SparkSession, folder: str) -> DataFrame:
    """Each series rebuilt from its changes rounded to four decimals."""
    seqs = sequences_of(spark, folder).select("row_no", "points").repartition("row_no")
    return S.accumulate_deltas(S.explode_points(seqs, ["row_no"]), ["row_no"]) \
        .select("row_no", "step", "axis", "value")


def blend_points(spark: SparkSession, folder: str) -> DataFrame:
    """Midpoints of consecutive steps."""
    return S.blend_points(sequences_of(spark, folder), 0.5)


def bucket_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per label and length bucket: counts, range of axis 0 and the longest series."""
    return S.bucket_profile(sequences_of(spark, folder), WINDOW_SIZE, 0)


def shuffle_and_cap(spark: SparkSession, folder: str) -> DataFrame:
    """A seeded shuffle keeping at most 2,500 series per label."""
    return D.shuffle_and_cap(sequences_of(spark, folder), CAP_PER_LABEL, SEED).select(
        "row_no", "label", "rank")


def stratified_split(spark: SparkSession, folder: str) -> DataFrame:
    """The first 80% of each label (in shuffled order) train, the rest test."""
    capped = D.shuffle_and_cap(sequences_of(spark, folder), CAP_PER_LABEL, SEED) \
        .withColumn("origin", F.lit("real"))
    return D.split_fraction(capped, ["label", "origin"], ["rank"], TRAIN_FRACTION).select(
        "row_no", "label", "origin", "split")


def head_tail_split(spark: SparkSession, folder: str) -> DataFrame:
    """The first 66 of each shuffled label train, the last 22 test."""
    capped = D.shuffle_and_cap(sequences_of(spark, folder), CAP_PER_LABEL, SEED)
    return D.head_tail_split(capped, 66, 22).select("row_no", "label", "split")


def class_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Series per split and label of the stratified split."""
    return D.class_counts(stratified_split(spark, folder))


def anomalous_donors(spark: SparkSession, folder: str) -> DataFrame:
    return sequences_of(spark, folder).where((F.col("label") == 1) & (F.col("steps") > 0))


def sample_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Donor and length of each of 100 new anomalous series."""
    return O.sample_lengths(anomalous_donors(spark, folder), SYNTHETIC_SERIES, WINDOW_SIZE,
                            LENGTH_JITTER, SEED).select("synthetic_id", "donor", "new_len")


def warp_time(spark: SparkSession, folder: str) -> DataFrame:
    """Each new series' donor stretched in time, one row per new step."""
    donors = anomalous_donors(spark, folder)
    plan = O.sample_lengths(donors, SYNTHETIC_SERIES, WINDOW_SIZE, LENGTH_JITTER, SEED)
    warped = O.warp_points(plan, donors, WARP_SD, SEED)
    return warped.select("synthetic_id", F.posexplode(F.arrays_zip("sources", "points")).alias("step", "z")) \
        .select("synthetic_id", F.col("step").cast("int").alias("step"),
                F.col("z.sources").cast("int").alias("source_step"), F.col("z.points").alias("point"))


def jitter_relative(spark: SparkSession, folder: str) -> DataFrame:
    """Every point after the first moved by 1% of itself in a random direction."""
    seqs = sequences_of(spark, folder)
    return O.jittered_steps(seqs, O.jitter_relative_points(F.col("points"), F.col("row_no"),
                                                           JITTER_RADIUS, SEED))


def jitter_unit_ball(spark: SparkSession, folder: str) -> DataFrame:
    """Every point after the first moved by a uniform draw from the unit ball."""
    seqs = sequences_of(spark, folder)
    return O.jittered_steps(seqs, O.jitter_unit_ball_points(F.col("points"), F.col("row_no"), SEED))


def synthetic_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """100 synthetic anomalous series from the real ones."""
    return O.oversample(anomalous_donors(spark, folder), SYNTHETIC_SERIES, WINDOW_SIZE,
                        LENGTH_JITTER, WARP_SD, JITTER_RADIUS, SMOOTHING, SEED)


def write_synthetic(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Write the synthetic series with origin ``synthetic`` and read them back."""
    synth = synthetic_anomalies(spark, folder).withColumn("origin", F.lit("synthetic"))
    synth.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def oversample_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Generate 100 synthetic anomalous series, write them with origin
    ``synthetic`` under a new run folder, and return them."""
    out = os.path.join(run_folder(spark, "synthetic"), "sequences")
    return write_synthetic(spark, folder, out).select("synthetic_id", "donor", "label", "steps", "points")


def oversample_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Length buckets of the real anomalous series and the 100 synthetic ones
    made from them: counts of each, axis-0 range and longest series."""
    return S.origin_bucket_profile(anomalous_donors(spark, folder), synthetic_anomalies(spark, folder),
                                   WINDOW_SIZE, 0)


def mix_datasets(spark: SparkSession, folder: str) -> DataFrame:
    """Real series of the stratified split stacked with synthetic ones split
    the same way (the first 80% of synthetic ids train)."""
    seqs = S.take_dims(sequences_of(spark, folder), FEATURES)
    capped = D.shuffle_and_cap(seqs, CAP_PER_LABEL, SEED).withColumn("origin", F.lit("real"))
    real = D.split_fraction(capped, ["label", "origin"], ["rank"], TRAIN_FRACTION)
    synth = D.split_fraction(S.take_dims(synthetic_anomalies(spark, folder), FEATURES)
                             .withColumn("origin", F.lit("synthetic")),
                             ["label", "origin"], ["synthetic_id"], TRAIN_FRACTION)
    return D.mix_datasets(real, synth).select("series_key", "label", "origin", "split", "steps")


# Reference SQL (DuckDB).

#: Parsed sequences: the matrix text, checked for its characters, parsed, and
#: refused if a value is missing or not finite, if steps differ in width, or if
#: steps are narrower than the feature count.
PARSED_SEQUENCES_SQL = rf"""
WITH p AS (
  SELECT row_no, label,
         CASE WHEN regexp_matches(timeseries, '^[-+0-9.eE,\[\]\s]*$') AND json_valid(timeseries)
              THEN try_cast(from_json(timeseries, '[["DOUBLE"]]') AS DOUBLE[][]) END AS points
  FROM labelled_sequences)
SELECT row_no, label, len(points)::INT AS steps,
       CASE WHEN len(points) > 0 THEN len(points[1]) END::INT AS width, points
FROM p
WHERE label IS NOT NULL AND points IS NOT NULL
  AND NOT coalesce(list_bool_or(list_transform(points, lambda s:
        coalesce(list_bool_or(list_transform(s, lambda x: x IS NULL OR isnan(x) OR isinf(x))), false))), false)
  AND len(list_distinct(list_transform(points, lambda s: len(s)))) <= 1
  AND (len(points) = 0 OR len(points[1]) >= {FEATURES})
"""

READ_SEQUENCES_SQL = PARSED_SEQUENCES_SQL

READ_SEQUENCE_LINES_SQL = r"""
WITH l AS (SELECT line_no, trim(line) AS t FROM sequence_lines),
w AS (SELECT line_no, substr(t, 2, length(t) - 2) AS body FROM l
      WHERE length(t) >= 2 AND left(t, 1) = '(' AND right(t, 1) = ')'),
s AS (SELECT line_no, trim(split_part(body, ',', 1)) AS lab,
             trim(substr(body, instr(body, ',') + 1)) AS m
      FROM w WHERE instr(body, ',') > 0),
p AS (SELECT line_no, TRY_CAST(lab AS INTEGER) AS label,
             CASE WHEN regexp_matches(m, '^[-+0-9.eE,\[\]\s]*$') AND json_valid(m)
                  THEN try_cast(from_json(m, '[["DOUBLE"]]') AS DOUBLE[][]) END AS points
      FROM s WHERE regexp_matches(lab, '^[+-]?[0-9]+$'))
SELECT line_no, label, len(points)::INT AS steps, points FROM p
WHERE label IS NOT NULL AND points IS NOT NULL
  AND NOT coalesce(list_bool_or(list_transform(points, lambda s:
        coalesce(list_bool_or(list_transform(s, lambda x: x IS NULL OR isnan(x) OR isinf(x))), false))), false)
  AND len(list_distinct(list_transform(points, lambda s: len(s)))) <= 1
"""

TAKE_FIRST_FEATURES_SQL = f"""
SELECT row_no, label, steps, list_transform(points, lambda s: s[1:{FEATURES}]) AS points
FROM ({PARSED_SEQUENCES_SQL})
"""

#: Long form of the parsed sequences: one row per series, step and axis.
_LONG_SQL = f"""
WITH s AS (SELECT row_no, label, steps, generate_subscripts(points, 1) - 1 AS step,
                  unnest(points) AS p FROM ({PARSED_SEQUENCES_SQL}))
SELECT row_no, label, steps, step::INT AS step, (generate_subscripts(p, 1) - 1)::INT AS axis,
       unnest(p) AS x FROM s
"""

STANDARDIZE_SEQUENCES_SQL = f"""
WITH l AS (SELECT * FROM ({_LONG_SQL}) WHERE axis < {FEATURES}),
s AS (SELECT row_no, axis, avg(x) AS m, stddev_pop(x) AS sd, min(x) AS lo, max(x) AS hi
      FROM l GROUP BY row_no, axis)
SELECT l.row_no, l.label, l.step, l.axis AS feature,
       CASE WHEN s.lo = s.hi THEN 0.0 ELSE (l.x - s.m) / s.sd END AS z
FROM l JOIN s USING (row_no, axis)
"""

LENGTH_HISTOGRAM_SQL = f"""
WITH c AS (SELECT label, steps // {WINDOW_SIZE} AS bucket, count(*) AS series
           FROM ({PARSED_SEQUENCES_SQL}) GROUP BY ALL),
l AS (SELECT label, max(bucket) AS top, sum(series) AS total FROM c GROUP BY label),
g AS (SELECT label, total, unnest(range(top + 1)) AS bucket FROM l)
SELECT g.label, g.bucket::INT AS bucket, coalesce(c.series, 0)::BIGINT AS series,
       coalesce(c.series, 0) / g.total AS share
FROM g LEFT JOIN c ON g.label = c.label AND g.bucket = c.bucket
"""

RANK_BY_LENGTH_SQL = f"""
WITH b AS (SELECT row_no, label, steps, (steps // {WINDOW_SIZE})::INT AS bucket
           FROM ({PARSED_SEQUENCES_SQL}))
SELECT row_no, label, bucket, steps,
       (row_number() OVER (PARTITION BY label, bucket ORDER BY steps, row_no) - 1)::INT AS pos,
       max(steps) OVER (PARTITION BY label, bucket) AS bucket_longest
FROM b
"""

SEQUENCE_CENTROIDS_SQL = f"""
SELECT row_no, axis, avg(x) AS centroid FROM ({_LONG_SQL}) GROUP BY row_no, axis
"""

MOVING_AVERAGE_SQL = f"""
WITH a AS (SELECT row_no, step, axis,
                  avg(x) OVER (PARTITION BY row_no, axis ORDER BY step
                               ROWS BETWEEN {SMOOTHING} PRECEDING AND 1 PRECEDING) AS value
           FROM ({_LONG_SQL}))
SELECT row_no, (step - {SMOOTHING})::INT AS step, axis, value FROM a WHERE step >= {SMOOTHING}
"""

ACCUMULATE_DELTAS_SQL = f"""
WITH d AS (SELECT row_no, step, axis, x,
                  CASE WHEN step = 1 THEN round(x::DECIMAL(38,18), 4)
                       WHEN step > 1 THEN round((x - lag(x) OVER (PARTITION BY row_no, axis ORDER BY step))
                                               ::DECIMAL(38,18), 4) END AS d
           FROM ({_LONG_SQL}))
SELECT row_no, step, axis,
       CASE WHEN step = 0 THEN x
            ELSE (sum(d) OVER (PARTITION BY row_no, axis ORDER BY step
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::DOUBLE END AS value
FROM d
"""

BLEND_POINTS_SQL = f"""
WITH l AS ({_LONG_SQL})
SELECT a.row_no, a.step, list(a.x + (b.x - a.x) * 0.5 ORDER BY a.axis) AS point
FROM l a JOIN l b ON a.row_no = b.row_no AND a.axis = b.axis AND b.step = a.step + 1
GROUP BY a.row_no, a.step
"""

BUCKET_PROFILE_SQL = f"""
WITH l AS (SELECT row_no, label, steps, (steps // {WINDOW_SIZE})::INT AS bucket, x
           FROM ({_LONG_SQL}) WHERE axis = 0)
SELECT label, bucket, count(DISTINCT row_no) AS series, min(x) AS min_axis, max(x) AS max_axis,
       max(steps)::INT AS longest
FROM l GROUP BY label, bucket
"""

SHUFFLE_AND_CAP_SQL = f"""
WITH k AS (SELECT row_no, label, {uniform_sql(SEED, 'shuffle', 'row_no')} AS key
           FROM ({PARSED_SEQUENCES_SQL})),
r AS (SELECT row_no, label, row_number() OVER (PARTITION BY label ORDER BY key, row_no) AS rank FROM k)
SELECT row_no, label, rank::INT AS rank FROM r WHERE rank <= {CAP_PER_LABEL}
"""

STRATIFIED_SPLIT_SQL = f"""
WITH c AS (SELECT *, 'real' AS origin FROM ({SHUFFLE_AND_CAP_SQL})),
n AS (SELECT *, count(*) OVER (PARTITION BY label, origin) AS n,
             row_number() OVER (PARTITION BY label, origin ORDER BY rank) - 1 AS pos FROM c)
SELECT row_no, label, origin,
       CASE WHEN pos < floor(n * {TRAIN_FRACTION}) THEN 'train' ELSE 'test' END AS split
FROM n
"""

HEAD_TAIL_SPLIT_SQL = f"""
WITH c AS (SELECT *, max(rank) OVER (PARTITION BY label) AS n FROM ({SHUFFLE_AND_CAP_SQL})),
s AS (SELECT row_no, label,
             CASE WHEN rank <= least(66, n) THEN 'train'
                  WHEN rank > n - least(22, n - least(66, n)) THEN 'test' END AS split
      FROM c)
SELECT * FROM s WHERE split IS NOT NULL
"""

CLASS_COUNTS_SQL = f"""
WITH g AS (SELECT * FROM (VALUES ('train', 0), ('train', 1), ('test', 0), ('test', 1)) t(split, label)),
c AS (SELECT split, label, count(*) AS series FROM ({STRATIFIED_SPLIT_SQL}) GROUP BY ALL)
SELECT g.split, g.label, coalesce(c.series, 0)::BIGINT AS series
FROM g LEFT JOIN c ON g.split = c.split AND g.label = c.label
"""

#: The donors of the oversampler, numbered by length, with their bucket's range.
_DONORS_SQL = f"""
WITH d AS (SELECT row_no, steps, points, (steps // {WINDOW_SIZE})::INT AS bucket
           FROM ({PARSED_SEQUENCES_SQL}) WHERE label = 1 AND steps > 0)
SELECT row_no, steps, points, bucket,
       row_number() OVER (ORDER BY steps, row_no) - 1 AS idx,
       count(*) OVER () AS total,
       min(steps) OVER (PARTITION BY bucket) AS bucket_shortest,
       max(steps) OVER (PARTITION BY bucket) AS bucket_longest
FROM d
"""

_PLAN_SQL = f"""
WITH d AS ({_DONORS_SQL}),
n AS (SELECT range AS synthetic_id FROM range(1, {SYNTHETIC_SERIES + 1})),
p AS (SELECT synthetic_id, floor({uniform_sql(SEED, 'donor', 'synthetic_id')} * (SELECT max(total) FROM d))::BIGINT AS idx,
             {-LENGTH_JITTER} + {2 * LENGTH_JITTER} * {uniform_sql(SEED, 'length', 'synthetic_id')} AS u
      FROM n)
SELECT p.synthetic_id, d.row_no AS donor, d.steps AS donor_steps, d.points AS donor_points,
       least(greatest(trunc(d.steps + p.u)::INT, d.bucket_shortest), d.bucket_longest)::INT AS new_len,
       d.bucket_longest
FROM p JOIN d ON p.idx = d.idx
"""

SAMPLE_LENGTHS_SQL = f"SELECT synthetic_id, donor, new_len FROM ({_PLAN_SQL})"

WARP_TIME_SQL = f"""
WITH p AS ({_PLAN_SQL}),
s AS (SELECT synthetic_id, donor_steps, donor_points,
             unnest(range(least(new_len, bucket_longest)))::INT AS step FROM p),
r AS (SELECT synthetic_id, step, donor_points,
             CASE WHEN step = 0 THEN 0
                  ELSE least(abs(trunc(step + {WARP_SD} * {normal_sql(SEED, 'warp', 'synthetic_id', 'step')})),
                             donor_steps - 1) END::INT AS source_step
      FROM s)
SELECT synthetic_id, step, source_step, donor_points[source_step + 1] AS point FROM r
"""

JITTER_RELATIVE_SQL = f"""
WITH l AS (SELECT row_no, step, axis, x, {normal_sql(SEED, 'jitter', 'row_no', 'step', 'axis')} AS u
           FROM ({_LONG_SQL}) WHERE step >= 1),
n AS (SELECT *, sqrt(sum(u * u) OVER (PARTITION BY row_no, step)) AS norm
      FROM l)
SELECT row_no, step,
       list(x + x * {JITTER_RADIUS} * u / norm ORDER BY axis) AS point
FROM n GROUP BY row_no, step
"""
