"""Labelled multivariate sequences: parsing, reshaping and per-series statistics.

A sequence is one row: a key, a ``label``, ``steps``, ``width`` and ``points``
(``array<array<double>>``, one inner array per step). Series are short (a few
hundred steps), so per-series work runs as higher-order array functions inside
the row (``transform``, ``aggregate``, ``zip_with``) with no shuffle at all.
Only outputs that are one row per step, or running sums across steps, explode
the arrays, and then the exploded rows stay in the partition of their series.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobscope.operators.common import ranked
from jobscope.session import checkpoint_root

MATRIX_TYPE = "array<array<double>>"

#: Text a numeric JSON matrix may contain: digits, signs, decimal points,
#: exponents, brackets, commas and white space. ``NaN``, ``Infinity``, ``null``,
#: ``true`` and quoted strings are thereby refused.
MATRIX_CHARS = r"^[-+0-9.eE,\[\]\s]*$"


def _points_ok(points: Column) -> Column:
    return ~F.exists(points, lambda step: F.exists(step, lambda x: x.isNull() | F.isnan(x)))


def parse_matrix(text: Column, min_width: int | None = None) -> Column:
    """A struct ``(points, steps, width, reason)`` from JSON matrix text.

    ``reason`` is NULL when the text parses into equally long steps of finite
    numbers (and at least ``min_width`` of them), else one of ``unparsable``,
    ``missing value``, ``ragged`` or ``too narrow``. ``[]`` parses with 0 steps
    and a NULL width.
    """
    def checked(points):
        widths = F.array_distinct(F.transform(points, lambda s: F.size(s)))
        width = F.when(F.size(widths) == 1, widths.getItem(0))
        reason = (F.when(points.isNull(), F.lit("unparsable"))
                  .when(~_points_ok(points), F.lit("missing value"))
                  .when(F.size(widths) > 1, F.lit("ragged")))
        if min_width is not None:
            reason = reason.when(width < min_width, F.lit("too narrow"))
        return F.struct(points.alias("points"), F.size(points).alias("steps"),
                        width.alias("width"), reason.alias("reason"))
    return bind(F.when(text.rlike(MATRIX_CHARS), F.from_json(text, MATRIX_TYPE)), checked)


def read_sequences(raw: DataFrame, min_width: int = 18, once: bool = False) -> tuple[DataFrame, DataFrame]:
    """Parse ``row_no, label, timeseries`` rows into sequences and a quarantine.

    Returns ``(sequences, quarantine)``. Sequences have a non-NULL label and a
    matrix that parses (see :func:`parse_matrix`); every other row goes to the
    quarantine with its ``reason`` and the raw text. With ``once`` all rows are parsed
    right away and written as a checkpoint, for work that reads them several times. The text
    is dealt out before that, since a table in one file would be parsed by one task.
    """
    if once:
        checkpoint_root(raw.sparkSession)
        raw = raw.repartition(2 * raw.sparkSession.sparkContext.defaultParallelism, "row_no")
    parsed = raw.select("row_no", "label", "timeseries",
                        parse_matrix(F.col("timeseries"), min_width).alias("m"))
    parsed = parsed.checkpoint() if once else parsed
    reason = F.when(F.col("label").isNull(), F.lit("no label")).otherwise(F.col("m.reason"))
    good = parsed.where(reason.isNull()).select(
        "row_no", "label", F.col("m.steps").cast("int").alias("steps"),
        F.col("m.width").cast("int").alias("width"), F.col("m.points").alias("points"))
    bad = parsed.where(reason.isNotNull()).select("row_no", "label", reason.alias("reason"),
                                                  "timeseries")
    return good, bad


#: The wrapped text form: ``(label, [[...], ...])``.
WRAPPED_LINE = r"^\((.*)\)$"


def read_sequence_lines(lines: DataFrame) -> DataFrame:
    """Parse ``(label, matrix)`` lines into ``line_no, label, steps, points``.

    Lines that, trimmed, do not start with ``(`` and end with ``)`` (a header,
    blank or stray lines) are skipped; so are lines whose label is not an
    integer or whose matrix does not parse.
    """
    body = F.regexp_extract(F.trim(F.col("line")), WRAPPED_LINE, 1)
    wrapped = F.trim(F.col("line")).rlike(WRAPPED_LINE)
    label_text = F.trim(F.substring_index(body, ",", 1))
    matrix_text = F.trim(F.expr("substr(_body, instr(_body, ',') + 1)"))
    staged = (lines.where(wrapped).withColumn("_body", body)
              .where(F.instr(F.col("_body"), ",") > 0)
              .select("line_no", label_text.alias("_label"),
                      parse_matrix(matrix_text).alias("m")))
    return (staged.where(F.col("_label").rlike(r"^[+-]?[0-9]+$") & F.col("m.reason").isNull())
            .select("line_no", F.col("_label").try_cast("int").alias("label"),
                    F.col("m.steps").cast("int").alias("steps"), F.col("m.points").alias("points"))
            .where(F.col("label").isNotNull()))


def import_lines(lines: DataFrame, header: str = "label|timeseries", min_width: int = 18) -> tuple[DataFrame, DataFrame]:
    """Series from ``value`` lines of the form ``label|matrix``, and the lines that are none.

    Returns ``(series, rejected)``. A series is known by ``series_key``, a digest
    of its matrix text without white space, so it keeps its identity however the
    lines are spread over files. Lines with the same key and label are one row with
    the number of ``copies``. A rejected line has a ``reason`` (``no separator``,
    ``no label`` or one of :func:`parse_matrix`) and its ``copies``. Equal lines
    are combined before they are parsed; those equal to ``header`` are skipped.
    """
    counted = lines.where(F.col("value") != header).groupBy("value").agg(F.count(F.lit(1)).alias("copies"))
    text = F.expr("substr(value, instr(value, '|') + 1)")
    label = F.trim(F.substring_index("value", "|", 1))
    parsed = counted.select(
        "value", "copies", text.alias("text"), F.when(label.rlike(r"^[+-]?[0-9]+$"), label.try_cast("int")).alias("label"),
        parse_matrix(text, min_width).alias("m"))
    reason = (F.when(~F.contains("value", F.lit("|")), F.lit("no separator")).when(F.col("label").isNull(), F.lit("no label"))
              .otherwise(F.col("m.reason")))
    judged = parsed.withColumn("reason", reason)
    key = F.sha2(F.regexp_replace("text", r"[ \t\r\n]", "").cast("binary"), 256)
    series = (judged.where(F.col("reason").isNull()).groupBy(key.alias("series_key"), "label")
              .agg(F.sum("copies").alias("copies"), F.first("m").alias("m"))
              .select("series_key", "label", "copies", F.col("m.steps").cast("int").alias("steps"), "m.points"))
    return series, judged.where(F.col("reason").isNotNull()).select("value", "copies", "reason")


def take_dims(seqs: DataFrame, dim: int = 18) -> DataFrame:
    """Keep the first ``dim`` values of every step."""
    return seqs.withColumn("points", F.transform("points", lambda s: F.slice(s, 1, dim)))


def _axes(width: Column) -> Column:
    """Axis numbers ``0 .. width - 1``; empty for a NULL or zero width."""
    return F.when(F.coalesce(width, F.lit(0)) > 0, F.sequence(F.lit(0), width - 1)) \
        .otherwise(F.array().cast("array<int>"))


def _width(points: Column) -> Column:
    return F.coalesce(F.size(F.get(points, 0)), F.lit(0))


def axis_means(points: Column) -> Column:
    """Per-axis mean over the steps of ``points`` (an empty array for no steps)."""
    return bind(points, lambda p: F.transform(_axes(_width(p)), lambda a: F.aggregate(
        p, F.lit(0.0), lambda acc, s: acc + F.get(s, a)) / F.size(p)))


def bind(value: Column, fn) -> Column:
    """Evaluate ``value`` once and hand it to ``fn`` as a lambda variable.

    An expression used inside a lambda is evaluated again for every element;
    binding it first keeps per-series statistics from being recomputed per step.
    """
    return F.get(F.transform(F.array(value), fn), 0)


def transpose(points: Column) -> Column:
    """Steps by axes to axes by steps: one array of values per axis."""
    return bind(points, lambda p: F.transform(_axes(_width(p)), lambda a: F.transform(
        p, lambda s: F.get(s, a))))


def standardize_columns(points: Column) -> Column:
    """Per axis, the z-scores of its values over the steps (axes by steps).

    Population deviation; the mean is taken first and the deviation from it in
    a second pass, so large offsets lose no precision. An axis whose values are
    all equal gives 0 at every step.
    """
    def z_scores(c):
        n = F.size(c)
        return bind(F.aggregate(c, F.lit(0.0), lambda acc, x: acc + x) / n, lambda m: bind(
            F.struct(F.sqrt(F.aggregate(c, F.lit(0.0), lambda acc, x: acc + (x - m) * (x - m)) / n)
                     .alias("sd"),
                     (F.array_min(c) == F.array_max(c)).alias("flat")),
            lambda st: F.transform(c, lambda x: F.when(st["flat"], F.lit(0.0))
                                   .otherwise((x - m) / st["sd"]))))
    return F.transform(transpose(points), z_scores)


def standardize_points(points: Column) -> Column:
    """Each axis z-scored over the steps, steps by axes like ``points``."""
    return untranspose(standardize_columns(points), F.size(points))


def untranspose(cols: Column, steps: Column) -> Column:
    """Axes by steps back to steps by axes."""
    idx = F.when(steps > 0, F.sequence(F.lit(0), steps - 1)).otherwise(F.array().cast("array<int>"))
    return bind(cols, lambda cs: F.transform(idx, lambda t: F.transform(cs, lambda c: F.get(c, t))))


def explode_points(seqs: DataFrame, keys: list[str], points: str = "points",
                   value: str = "value") -> DataFrame:
    """One row per key, ``step`` and ``axis`` with the point's ``value``."""
    steps = seqs.select(*keys, F.posexplode(points).alias("step", "_p"))
    return steps.select(*keys, F.col("step").cast("int").alias("step"),
                        F.posexplode("_p").alias("axis", value)) \
        .withColumn("axis", F.col("axis").cast("int"))


def standardize_sequences(seqs: DataFrame) -> DataFrame:
    """``row_no, label, step, feature, z``: each feature z-scored over its own steps."""
    z = seqs.select("row_no", "label", standardize_columns(F.col("points")).alias("_cols"))
    per_feature = z.select("row_no", "label", F.posexplode("_cols").alias("feature", "_c"))
    return per_feature.select("row_no", "label", F.posexplode("_c").alias("step", "z"),
                              F.col("feature").cast("int").alias("feature")) \
        .select("row_no", "label", F.col("step").cast("int").alias("step"), "feature", "z")


def with_bucket(seqs: DataFrame, window_size: int = 60) -> DataFrame:
    return seqs.withColumn("bucket", F.floor(F.col("steps") / window_size).cast("int"))


def length_histogram(seqs: DataFrame, window_size: int = 60) -> DataFrame:
    """Series per label and length bucket (``steps div window_size``).

    Every bucket from 0 to the label's largest one appears, empty ones with 0
    series. ``share`` is the bucket's part of the label's series. The counts
    are a partial aggregate per task and then one small table per label.
    """
    counts = with_bucket(seqs, window_size).groupBy("label", "bucket").agg(
        F.count(F.lit(1)).alias("series"))
    per_label = counts.groupBy("label").agg(F.max("bucket").alias("_top"),
                                            F.sum("series").alias("_total"))
    grid = per_label.select("label", "_total",
                            F.explode(F.sequence(F.lit(0), F.col("_top"))).alias("bucket"))
    return (grid.join(counts, ["label", "bucket"], "left")
            .select("label", F.col("bucket").cast("int").alias("bucket"),
                    F.coalesce("series", F.lit(0)).cast("bigint").alias("series"),
                    (F.coalesce("series", F.lit(0)) / F.col("_total")).alias("share")))


def rank_by_length(seqs: DataFrame, window_size: int = 60) -> DataFrame:
    """Position of each series in its (label, bucket) by ``steps`` then ``row_no``.

    Adds ``bucket``, ``pos`` (from 0) and ``bucket_longest``. Ranking cuts each
    group into (steps, row_no range) chunks, so a crowded bucket is spread over
    many tasks instead of one.
    """
    b = with_bucket(seqs, window_size)
    chunk = F.struct(F.col("steps"), F.floor(F.col("row_no") / F.lit(1 << 16)))
    pos = ranked(b, ["label", "bucket"], [F.col("steps"), F.col("row_no")], chunk)
    longest = b.groupBy("label", "bucket").agg(F.max("steps").alias("bucket_longest"))
    return pos.join(longest, ["label", "bucket"]).withColumn("pos", F.col("pos").cast("int"))


def centroids(seqs: DataFrame) -> DataFrame:
    """``row_no, axis, centroid``: each series' mean point, for series with steps."""
    means = seqs.where(F.col("steps") > 0).select("row_no", axis_means(F.col("points")).alias("c"))
    return means.select("row_no", F.posexplode("c").alias("axis", "centroid")) \
        .withColumn("axis", F.col("axis").cast("int"))


def moving_average_points(points: Column, window: int = 3) -> Column:
    """Trailing means: output step ``i - window`` is the mean of input steps
    ``i - window .. i - 1``, for ``i = window .. len - 1``. The last input step
    is never used; ``len <= window`` gives an empty array."""
    def smooth(p):
        n = F.size(p)
        out_steps = F.when(n > window, F.sequence(F.lit(window), n - 1)).otherwise(
            F.array().cast("array<int>"))
        return bind(_axes(_width(p)), lambda axes: F.transform(out_steps, lambda i: F.transform(
            axes, lambda a: F.aggregate(F.slice(p, i - window + 1, window), F.lit(0.0),
                                        lambda acc, s: acc + F.get(s, a)) / window)))
    return bind(points, smooth)


def moving_average(seqs: DataFrame, window: int = 3) -> DataFrame:
    """``row_no, step, axis, value`` of the trailing moving average."""
    sm = seqs.select("row_no", moving_average_points(F.col("points"), window).alias("points"))
    return explode_points(sm, ["row_no"])


def accumulate_deltas(long: DataFrame, keys: list[str], scale: int = 4) -> DataFrame:
    """Rebuild each series from its rounded step-to-step changes.

    ``long`` has ``keys, step, axis, value``. ``y[0] = g[0]`` and
    ``y[t] = round(y[t-1] + g[t] - g[t-1], scale)``. Since ``y[t-1]`` is
    already on the ``scale`` grid, that equals ``round(g[1])`` plus the sum of
    later rounded changes, which a running sum computes exactly in decimals.
    The running window is per series and axis; ``long`` should be partitioned
    by ``keys`` so it needs no further shuffle.
    """
    from pyspark.sql import Window
    w = Window.partitionBy(*keys, "axis").orderBy("step")
    dec = f"decimal(38,{scale})"
    delta = F.when(F.col("step") == 1, F.round(F.col("value").cast("decimal(38,18)"), scale)) \
        .otherwise(F.round((F.col("value") - F.lag("value").over(w)).cast("decimal(38,18)"), scale))
    staged = long.withColumn("_d", F.when(F.col("step") >= 1, delta.cast(dec)))
    running = F.sum("_d").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return staged.withColumn("value", F.when(F.col("step") == 0, F.col("value"))
                             .otherwise(running.cast("double"))).drop("_d")


def blend_points(seqs: DataFrame, d: float = 0.5) -> DataFrame:
    """``row_no, step, point``: for each pair of consecutive steps, the point a
    fraction ``d`` of the way from the first to the second."""
    pairs = F.when(F.col("steps") > 1, F.sequence(F.lit(0), F.col("steps") - 2)).otherwise(
        F.array().cast("array<int>"))
    blended = bind(F.col("points"), lambda p: F.transform(pairs, lambda t: F.zip_with(
        F.get(p, t), F.get(p, t + 1), lambda p1, p2: p1 + (p2 - p1) * F.lit(d))))
    return seqs.select("row_no", F.posexplode(blended).alias("step", "point")) \
        .withColumn("step", F.col("step").cast("int"))


def bucket_profile(seqs: DataFrame, window_size: int = 60, axis: int = 0) -> DataFrame:
    """Per label and non-empty length bucket: series, one axis' range, longest series.

    Each series first reduces its own axis to a minimum and maximum inside the
    row, so the grouped aggregate reads one small row per series.
    """
    vals = F.transform("points", lambda s: F.get(s, axis))
    per = with_bucket(seqs.where(F.col("steps") > 0), window_size).select(
        "label", "bucket", "steps", F.array_min(vals).alias("_lo"), F.array_max(vals).alias("_hi"))
    return per.groupBy("label", "bucket").agg(
        F.count(F.lit(1)).alias("series"), F.min("_lo").alias("min_axis"),
        F.max("_hi").alias("max_axis"), F.max("steps").cast("int").alias("longest"))


def origin_bucket_profile(real: DataFrame, synthetic: DataFrame, window_size: int = 60,
                          axis: int = 0) -> DataFrame:
    """Per label and non-empty length bucket of real and synthetic series
    together: how many of each, one axis' range over both, and the longest
    series, for comparing the oversampler's output with its input."""
    vals = F.transform("points", lambda s: F.get(s, axis))
    both = (real.select("label", "steps", "points", F.lit("real").alias("origin"))
            .unionByName(synthetic.select("label", "steps", "points", F.lit("synthetic").alias("origin"))))
    per = with_bucket(both.where(F.col("steps") > 0), window_size).select(
        "label", "bucket", "steps", "origin", F.array_min(vals).alias("_lo"), F.array_max(vals).alias("_hi"))
    return per.groupBy("label", "bucket").agg(
        F.count(F.when(F.col("origin") == "real", 1)).alias("real_series"),
        F.count(F.when(F.col("origin") == "synthetic", 1)).alias("synthetic_series"),
        F.min("_lo").alias("min_axis"), F.max("_hi").alias("max_axis"),
        F.max("steps").cast("int").alias("longest"))
