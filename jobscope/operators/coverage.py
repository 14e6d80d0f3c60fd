"""Which catalogued sensors went silent, and for how long.

A channel that delivers thousands of readings a second is measured hour by hour:
each hour gives its first and last valid reading and the longest pause between
them, and a day is put together from those. Devices that serve many nodes are
measured once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobscope.functions.timeutil import DEFAULT_ZONE, local_date_of_millis
from jobscope.functions.values import node_id_of, node_name, parse_value
from jobscope.operators.common import join_null_safe, small_side

#: What tells the readings of one catalogued channel from those of others.
_SOURCE = ["metric", "node_key", "kind", "cmp", "occ", "id", "rate"]
_HOUR_MS = 3_600_000


def _source_days(readings: DataFrame, sources: DataFrame, days: DataFrame, zone: str) -> DataFrame:
    """Per source and day with valid readings: how many (``valid``) and the longest pause (``gap``, ms)."""
    named = [F.col(c).alias(f"_{c}") for c in _SOURCE]
    key = F.coalesce(node_id_of("node").cast("string"), F.col("node"))
    valid = readings.where(parse_value("value").isNotNull()).select("metric", key.alias("node_key"), "cmp", "occ", "id", "rate", "epoch_ms")
    ch = small_side(sources.select(*named))
    tags = F.when(F.col("_kind") == "tagged", F.col("cmp").eqNullSafe(F.col("_cmp")) & F.col("occ").eqNullSafe(F.col("_occ"))
                  & F.col("id").eqNullSafe(F.col("_id"))).when(F.col("_kind") == "power", F.col("rate").eqNullSafe(F.col("_rate"))).otherwise(True)
    mine = valid.join(ch, (F.col("metric") == F.col("_metric")) & (F.col("node_key") == F.col("_node_key")) & tags)
    dated = (mine.select(*[F.col(f"_{c}").alias(c) for c in _SOURCE], "epoch_ms")
             .withColumn("day", local_date_of_millis("epoch_ms", zone)).join(F.broadcast(days), "day")
             .withColumn("hour", F.floor(F.col("epoch_ms") / F.lit(_HOUR_MS))))
    hour = Window.partitionBy(*_SOURCE, "day", "hour").orderBy("epoch_ms")
    hours = (dated.withColumn("pause", F.col("epoch_ms") - F.lag("epoch_ms").over(hour))
             .groupBy(*_SOURCE, "day", "day_from", "day_to", "hour")
             .agg(F.count(F.lit(1)).alias("valid"), F.min("epoch_ms").alias("first"), F.max("epoch_ms").alias("last"),
                  F.max("pause").alias("pause")))
    day = Window.partitionBy(*_SOURCE, "day").orderBy("hour")
    before = F.coalesce(F.lag("last").over(day), F.col("day_from"))
    return (hours.withColumn("pause", F.greatest("pause", F.col("first") - before))
            .groupBy(*_SOURCE, "day").agg(F.sum("valid").alias("valid"), F.max("pause").alias("pause"),
                                          (F.max("day_to") - F.max("last")).alias("rest"))
            .select(*_SOURCE, "day", "valid", F.greatest("pause", "rest").alias("gap")))


def sensor_coverage(readings: DataFrame, catalog_rows: DataFrame, days: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Per local day, node and catalogued metric: channels, silent ones, valid readings and the longest gap.

    ``days`` is the short calendar with ``day``, ``day_start`` and ``day_end``. A
    gap is time in which one channel had no reading that is a number; the day's
    start and end bound it, so a silent channel's gap is the whole day.
    """
    days = days.select("day", F.unix_millis("day_start").alias("day_from"), F.unix_millis("day_end").alias("day_to"))
    channels = catalog_rows.withColumn("node_key", F.coalesce("device", F.col("node_id").cast("string")))
    found = _source_days(readings, channels.select(*_SOURCE).distinct(), days, zone)
    calendar = F.array(*[F.struct(F.lit(d["day"]).alias("day"), F.lit(d["day_to"] - d["day_from"]).alias("length"))
                         for d in days.collect()]).cast("array<struct<day:date, length:long>>")
    expected = channels.select("*", F.explode(calendar).alias("d")).select("node_id", "side", *_SOURCE, "d.*")
    every = join_null_safe(expected, found, [*_SOURCE, "day"], "left")
    return (every.groupBy("day", F.col("node_id").cast("long").alias("node_id"), "metric")
            .agg(F.count(F.lit(1)).alias("channels"), F.count_if(F.col("valid").isNull()).alias("silent"),
                 F.coalesce(F.sum("valid"), F.lit(0)).cast("long").alias("valid"),
                 (F.max(F.coalesce("gap", "length")) / 1000).alias("longest_gap_s"))
            .select("day", "node_id", node_name("node_id").alias("node"), "metric", "channels", "silent", "valid", "longest_gap_s"))
