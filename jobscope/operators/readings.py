"""Sensor readings: typed views, scans, metric lists, time bounds, quality.

A raw reading is ``(seq, metric, epoch_ms, node, cmp, occ, id, rate, value)``:
arrival order, UTC epoch milliseconds, the node or shared device, the tags of
tagged metrics, the sampling rate of power readings, and the value as text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobscope.functions.timeutil import (DEFAULT_ZONE, local_date, local_date_of_quarter, local_midnight, millis_to_ts,
                                         quarter_of)
from jobscope.functions.values import block_position, is_compute_node, node_id_of, parse_value
from jobscope.operators.common import chunked, earlier_chunks

#: Columns that identify one sensor channel.
CHANNEL = ["metric", "node", "cmp", "occ", "id", "rate"]

#: Case-sensitive substrings of metrics kept out of the analysis matrix.
DENIED_METRIC_SUBSTRINGS = ["power", "ASETEK", "LITEON", "PWR_IO", "PWR_STORE", "WINKCNT_P0"]

#: Positions, within each block of 45 nodes, of nodes kept out of the analysis matrix.
EXCLUDED_POSITIONS = [1, 8, 9, 16]


def compute_readings(readings: DataFrame) -> DataFrame:
    """Readings of compute nodes with ``node_id``, instant ``ts`` and parsed ``value``."""
    return (readings.where(is_compute_node("node"))
            .select("seq", node_id_of("node").alias("node_id"), "metric", "cmp", "occ", "id",
                    "rate", millis_to_ts("epoch_ms").alias("ts"),
                    parse_value("value").alias("value")))


def scan_window(readings: DataFrame, metrics: list[str], start_ms: int, stop_ms: int,
                tags: dict[str, str] | None = None) -> DataFrame:
    """Readings of ``metrics`` with ``start_ms <= epoch_ms < stop_ms`` and equal tags.

    Tag equalities apply to ``node``, ``cmp``, ``occ`` and ``id``; a NULL tag
    never matches. All predicates reach the Parquet scan.
    """
    cond = (F.col("metric").isin(list(metrics)) & (F.col("epoch_ms") >= F.lit(int(start_ms)))
            & (F.col("epoch_ms") < F.lit(int(stop_ms))))
    for k, v in (tags or {}).items():
        if k not in ("node", "cmp", "occ", "id"):
            raise ValueError(f"unknown tag {k}")
        cond = cond & (F.col(k) == F.lit(v))
    return readings.where(cond).select("seq", "metric", millis_to_ts("epoch_ms").alias("ts"),
                                       "node", "cmp", "occ", "id", "rate", "value")


def natural_key(c: str | Column) -> Column:
    """A sort key that orders names naturally: ``DIMM2`` before ``DIMM10``.

    The name splits into runs of digits and of other characters. Runs compare
    in turn; digit runs compare as integers (by length without leading zeros,
    then text), other runs as text.
    """
    col = F.col(c) if isinstance(c, str) else c
    runs = F.regexp_extract_all(col, F.lit(r"([0-9]+|[^0-9]+)"), 1)

    def key(run: Column) -> Column:
        digits = run.rlike(r"^[0-9]")
        stripped = F.regexp_replace(run, r"^0+(?=[0-9])", "")
        return F.struct(F.when(digits, F.lit("")).otherwise(run).alias("t"),
                        F.when(digits, F.length(stripped)).otherwise(F.lit(0)).alias("l"),
                        F.when(digits, stripped).otherwise(F.lit("")).alias("d"))

    return F.transform(runs, key)


def list_metrics(readings: DataFrame, names: list[str] | None = None) -> DataFrame:
    """Metric names of a run with their reading counts and natural order.

    ``names`` of ``['*']`` (or None) means every metric present. The count is a
    partial aggregate; ranking runs over the small set of distinct names.
    """
    df = readings
    if names and names != ["*"]:
        df = df.where(F.col("metric").isin(list(names)))
    counts = df.groupBy("metric").agg(F.count(F.lit(1)).alias("readings"))
    w = Window.orderBy(natural_key("metric"), "metric")
    return counts.select("metric", "readings", F.row_number().over(w).cast("int").alias("natural_rank"))


def exclude_for_analysis(readings: DataFrame, denied=None, excluded_positions=None,
                         block: int = 45) -> DataFrame:
    """Compute-node readings of allowed metrics on nodes not excluded from analysis."""
    denied = DENIED_METRIC_SUBSTRINGS if denied is None else denied
    excluded_positions = EXCLUDED_POSITIONS if excluded_positions is None else excluded_positions
    allowed = ~F.lit(False)
    for s in denied:
        allowed = allowed & ~F.col("metric").contains(s)
    nid = node_id_of("node")
    return (readings.where(allowed & is_compute_node("node"))
            .withColumn("node_id", nid)
            .where(~block_position("node_id", block).isin(excluded_positions))
            .select("seq", "metric", "node_id", "epoch_ms", "value"))


def day_bounds(days: DataFrame, zone: str = DEFAULT_ZONE, step_s: int = 10) -> DataFrame:
    """For a frame with a ``day`` column: local midnights as instants, slot count, folder label."""
    start = local_midnight("day", zone)
    end = local_midnight(F.date_add("day", 1), zone)
    fmt = "dd_MM_yyyy_HHmmss"
    label = F.concat(F.lit("FROM_"), F.date_format(F.col("day").cast("timestamp_ntz"), fmt),
                     F.lit("_TO_"), F.date_format(F.date_add("day", 1).cast("timestamp_ntz"), fmt))
    return (days.withColumn("day_start", start).withColumn("day_end", end)
            .withColumn("slots", ((F.unix_millis("day_end") - F.unix_millis("day_start"))
                                  / F.lit(step_s * 1000)).cast("int"))
            .withColumn("label", label))


def local_day_bounds(readings: DataFrame, first_day: str, last_day: str,
                     zone: str = DEFAULT_ZONE, step_s: int = 10) -> DataFrame:
    """One row per local day in ``[first_day, last_day]`` that has readings.

    The span is compared in epoch milliseconds, so no reading's local date is worked
    out for it. Use ``readings`` too where only the days are wanted: without the counts
    Spark drops the grouping by quarter hour, and converts the time of every reading.
    """
    first = F.unix_millis(local_midnight(F.lit(first_day).cast("date"), zone))
    after = F.unix_millis(local_midnight(F.date_add(F.lit(last_day).cast("date"), 1), zone))
    quarters = (readings.where((F.col("epoch_ms") >= first) & (F.col("epoch_ms") < after))
                .groupBy(quarter_of("epoch_ms").alias("quarter")).agg(F.count(F.lit(1)).alias("n")))
    days = (quarters.select(local_date_of_quarter("quarter", zone).alias("day"), "n")
            .groupBy("day").agg(F.sum("n").alias("readings")))
    return day_bounds(days, zone, step_s).select("day", "day_start", "day_end", "slots", "label",
                                                 "readings")


def unparsable_reason(value: str | Column) -> Column:
    """Why a reading's value is not a number, or NULL when it is one."""
    v = F.col(value) if isinstance(value, str) else value
    t = F.trim(v)
    return (F.when(v.isNull(), F.lit("null"))
            .when(t == "", F.lit("empty"))
            .when(parse_value(v).isNull(), F.lit("not_a_number")))


def quality_flags(readings: DataFrame, span_start: str, span_stop: str, zone: str = DEFAULT_ZONE,
                  chunk_ms: int = 6 * 3600 * 1000) -> DataFrame:
    """Each reading with its local ``day`` and quality flags.

    - ``repeated``: an earlier-arrived reading of the same channel has the same epoch_ms.
    - ``late``: an earlier-arrived reading of the same channel has a larger epoch_ms.
    - ``out_of_span``: epoch_ms outside the local span ``[span_start, span_stop)``.

    A channel is gone through backwards in time: a reading is late if any before it
    there has a lower seq, and repeated if the next has the same time. So one order of the
    readings gives both flags. One channel may hold a large share of all readings, so it is
    cut into ranges of ``chunk_ms``. Each starts with a row for all newer ones, which
    holds their lowest seq and comes from a small aggregate.
    """
    lo = F.unix_millis(local_midnight(F.lit(span_start).cast("date"), zone))
    hi = F.unix_millis(local_midnight(F.lit(span_stop).cast("date"), zone))
    # The names of a channel travel in the group alone.
    base = chunked(readings, CHANNEL, F.floor(-F.col("epoch_ms") / F.lit(chunk_ms))).drop(*CHANNEL)
    lowest = base.groupBy("_group").agg(F.min(F.when(F.col("epoch_ms").isNotNull(), F.col("seq"))).alias("_seq"))
    newer = (lowest.select("_group", F.min("_seq").over(earlier_chunks(CHANNEL)).alias("seq"), F.lit(True).alias("_newer"))
             .where(F.col("seq").isNotNull()))
    backwards = Window.partitionBy("_group").orderBy(F.desc("_newer"), F.desc("epoch_ms"), F.desc("seq"))
    before = F.min("seq").over(backwards.rowsBetween(Window.unboundedPreceding, -1))
    next_time, next_seq = (F.lead(c).over(backwards) for c in ("epoch_ms", "seq"))  # the end of a chunk has no next seq
    flagged = base.unionByName(newer, allowMissingColumns=True).withColumns({
        "late": F.coalesce(before < F.col("seq"), F.lit(False)),
        "repeated": next_seq.isNotNull() & next_time.eqNullSafe(F.col("epoch_ms"))})
    return flagged.where(F.col("_newer").isNull()).select(
        *[F.col(f"_group.{c}").alias(c) if c in CHANNEL else F.col(c) for c in readings.columns],
        local_date(millis_to_ts("epoch_ms"), zone).alias("day"), "late", "repeated",
        ((F.col("epoch_ms") < lo) | (F.col("epoch_ms") >= hi)).alias("out_of_span"), unparsable_reason("value").alias("reason"))


def quality_report(flagged: DataFrame) -> DataFrame:
    """Counts per metric and local day from :func:`quality_flags` rows."""
    return flagged.groupBy("metric", "day").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("reason").isNotNull()).alias("unparsable"),
        F.count_if("repeated").alias("repeated"),
        F.count_if("late").alias("late"),
        F.count_if("out_of_span").alias("out_of_span"),
    )


def rounded_times(readings: DataFrame, unit_ms: int = 5000, power_unit_ms: int = 1000,
                  power_metric: str = "power") -> DataFrame:
    """Add ``t_ms``: epoch_ms rounded to the nearest multiple of the alignment unit, halves to even,
    in exact integer arithmetic."""
    u = F.when(F.col("metric") == power_metric, F.lit(power_unit_ms)).otherwise(F.lit(unit_ms))
    q = F.floor(F.col("epoch_ms") / u)
    r = F.col("epoch_ms") - q * u
    q_round = (F.when(2 * r > u, q + 1)
               .when((2 * r == u) & (F.pmod(q, F.lit(2)) == 1), q + 1)
               .otherwise(q))
    return readings.withColumn("t_ms", (q_round * u).cast("bigint"))


def round_and_dedupe(readings: DataFrame, unit_ms: int = 5000, power_unit_ms: int = 1000,
                     power_metric: str = "power") -> DataFrame:
    """Round reading times to the alignment unit (:func:`rounded_times`) and keep the last arrival.

    Per channel and ``t_ms`` the reading with
    the highest seq wins, so an unparsable last value gives NULL even when an
    earlier one parsed. The winner is a ``max_by``
    aggregate, which combines map-side before the shuffle.
    """
    return last_arrivals(rounded_times(readings, unit_ms, power_unit_ms, power_metric))


def last_arrivals(rounded: DataFrame) -> DataFrame:
    """Of each channel's :func:`rounded_times` rows at one ``t_ms``, the one with the highest ``seq``, its value parsed."""
    # Numbers alone are aggregated in place by hash; text would have every reading sorted.
    parsed = rounded.select(*CHANNEL, "t_ms", "seq", parse_value("value").alias("value"))
    return parsed.groupBy(*CHANNEL, "t_ms").agg(F.max("seq").alias("seq"), F.max_by("value", "seq").alias("value"))


def split_by_arrival(readings: DataFrame, zone: str = DEFAULT_ZONE) -> tuple[DataFrame, DataFrame]:
    """Readings that came before any of a later local day, and those that came after one had.

    Arrival is the order of ``seq``. The first arrival of each day, a short table, decides.
    """
    quarters = (readings.groupBy(quarter_of("epoch_ms").alias("_quarter")).agg(F.min("seq").alias("_first"))
                .withColumn("_day", local_date_of_quarter("_quarter", zone)))
    later = Window.orderBy(F.unix_date("_day").cast("long").desc()).rangeBetween(Window.unboundedPreceding, -1)
    first = quarters.select("_quarter", F.min("_first").over(later).alias("_next"))
    marked = readings.withColumn("_of", quarter_of("epoch_ms")).join(F.broadcast(first), F.col("_of") == F.col("_quarter"), "left")
    late = F.coalesce(F.col("seq") > F.col("_next"), F.lit(False))
    return tuple(marked.where(kept).select(*readings.columns) for kept in (~late, late))


def order_series(readings: DataFrame, chunk_ms: int = 6 * 3600 * 1000) -> DataFrame:
    """Each reading's 0-based ``step`` within its channel, by epoch_ms then seq.

    Channels are numbered in time chunks of ``chunk_ms`` with offsets from the
    chunk counts, so one long channel never lands whole in a single task.
    """
    from jobscope.operators.common import ranked
    base = readings.select("seq", *CHANNEL, "epoch_ms")
    out = ranked(base, CHANNEL, ["epoch_ms", "seq"],
                 F.floor(F.col("epoch_ms") / F.lit(chunk_ms)), name="step")
    return out.select("seq", "metric", "node", "epoch_ms", F.col("step").cast("bigint"))
