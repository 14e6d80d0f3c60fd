"""Hourly and daily summaries of every sensor channel."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobscope.functions.timeutil import DEFAULT_ZONE, local_date_of_quarter, local_midnight, millis_to_ts, quarter_of
from jobscope.operators.common import small_side
from jobscope.operators.readings import CHANNEL
from jobscope.session import checkpoint_root


def last_arrived(readings: DataFrame) -> DataFrame:
    """Of each channel's readings at one time, the one with the highest ``seq``. Values are numbers."""
    # Numbers alone are aggregated in place by hash; text or structs would have every reading sorted.
    return (readings.where(F.col("epoch_ms").isNotNull()).groupBy(*CHANNEL, "day", "epoch_ms")
            .agg(F.max("seq").alias("seq"), F.max_by("value", "seq").alias("value")))


def with_local_day(readings: DataFrame, zone: str = DEFAULT_ZONE) -> tuple[DataFrame, list]:
    """Readings with their local ``day``, and the list of these days.

    The day is looked up by quarter hour, so its date is worked out once for each of these.
    """
    checkpoint_root(readings.sparkSession)
    quarters = (readings.where(F.col("epoch_ms").isNotNull()).select(quarter_of("epoch_ms").alias("_quarter")).distinct()
                .withColumn("day", local_date_of_quarter("_quarter", zone)).checkpoint())
    days = [r["day"] for r in quarters.select("day").distinct().collect()]
    return readings.withColumn("_quarter", quarter_of("epoch_ms")).join(small_side(quarters), "_quarter").drop("_quarter"), days


def summaries(readings: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Per channel, ``level`` and period from ``start``: counts, extremes, mean and last value of :func:`last_arrived` rows
    with their local ``day``.

    Levels are ``hour`` (UTC) and ``day`` (local). Minimum, maximum, mean and last
    are taken over readings that have a value. Days are added up from hours, so the
    readings are grouped once. ``day`` names the local day that a row belongs to.
    """
    value, hour = F.col("value"), F.floor(F.col("epoch_ms") / 3_600_000) * 3_600_000
    at = F.when(value.isNotNull(), F.col("epoch_ms"))
    hours = (readings.groupBy(*CHANNEL, "day", hour.alias("hour"))
             .agg(F.count(F.lit(1)).alias("readings"), F.count(value).alias("valid"), F.min(value).alias("min_value"),
                  F.max(value).alias("max_value"), F.sum(value).alias("total"), F.max(at).alias("last_ms"), F.max_by(value, at).alias("last")))
    days = (hours.groupBy(*CHANNEL, "day")
            .agg(*[F.sum(c).alias(c) for c in ("readings", "valid")], F.min("min_value").alias("min_value"),
                 F.max("max_value").alias("max_value"), F.sum("total").alias("total"), F.max_by("last", "last_ms").alias("last")))
    rows = (hours.withColumn("level", F.lit("hour")).withColumn("start", millis_to_ts("hour")).drop("hour", "last_ms")
            .unionByName(days.withColumn("level", F.lit("day")).withColumn("start", local_midnight("day", zone))))
    return rows.select(*CHANNEL, "level", "start", "readings", "valid", "min_value", "max_value",
                       F.try_divide("total", "valid").alias("mean_value"), F.col("last").alias("last_value"), "day")
