"""Exact quantiles of groups of any size.

A sketch cuts each group's distinct values into ranges of about equal length. The
counts per range tell which one holds the wanted rank, and only that range is put
in order. So a group with billions of values is never sorted whole, and equal
values are one row from the start. Groups of values that one task can hold are
sorted there instead, which moves each value once.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobscope.operators.common import small_side

#: Ranges that the distinct values of a group are cut into.
RANGES = 64

#: Most values of a group that are sorted in one task.
GROUP_VALUES = 1_000_000


def _rank(n: str, f: Fraction) -> str:
    return f"({n} * {f.numerator} + {f.denominator - 1}) DIV {f.denominator}"


def packed_quantiles(rows: DataFrame, keys: list[str], values: str, wanted: dict[str, Fraction],
                     most: int = GROUP_VALUES) -> DataFrame:
    """:func:`exact_quantiles` of arrays of ``values``, of which a group may have several.

    Groups of up to ``most`` values are sorted whole, larger ones by ranges. ``keys`` are never null.
    """
    sizes = rows.groupBy(*keys).agg(F.sum(F.size(values)).alias("n"))
    large = small_side(sizes.where(F.col("n") > most).select(*keys))
    whole = (rows.join(large, keys, "left_anti").groupBy(*keys).agg(F.sort_array(F.flatten(F.collect_list(values))).alias("_v"))
             .withColumn("n", F.size("_v").cast("long")))
    found = whole.select(*keys, "n", *[F.expr(f"element_at(_v, CAST({_rank('n', f)} AS INT))").alias(name) for name, f in wanted.items()])
    rest = rows.join(large, keys, "left_semi").select(*keys, F.explode(values).alias("_value"))
    return found.unionByName(exact_quantiles(rest, keys, "_value", wanted))


def exact_quantiles(rows: DataFrame, keys: list[str], value: str, wanted: dict[str, Fraction], ranges: int = RANGES) -> DataFrame:
    """Per group: ``n``, its values that are not null, and each of the ``wanted`` quantiles.

    A quantile f is the value at the smallest rank r with r >= f * n, with values
    in ascending order and ranks from 1; nothing is interpolated. Groups without
    values are left out. ``rows`` are read several times, so they should be a
    written or kept table.
    """
    counts = rows.where(F.col(value).isNotNull()).groupBy(*keys, F.col(value).alias("v")).agg(F.count(F.lit(1)).alias("c"))
    steps = [i / ranges for i in range(1, ranges)]
    cuts = counts.groupBy(*keys).agg(F.percentile_approx("v", steps, 20 * ranges).alias("cuts"), F.sum("c").alias("n"))
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
    named = [F.col(k).alias(f"_{k}") for k in keys]
    placed = (counts.join(cuts.select(*named, "cuts", "n"), same).drop(*[f"_{k}" for k in keys])
              .withColumn("range", F.size(F.filter("cuts", lambda cut: cut < F.col("v")))).drop("cuts"))
    earlier = Window.partitionBy(*keys).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranks = F.array(*[F.struct(F.lit(name).alias("name"), F.expr(_rank("n", f)).alias("rank")) for name, f in wanted.items()])
    holding = (placed.groupBy(*keys, "range").agg(F.sum("c").alias("held"), F.max("n").alias("n"))
               .withColumn("before", F.coalesce(F.sum("held").over(earlier), F.lit(0)))
               .select(*named, F.col("range").alias("_range"), "before", "held", F.explode(ranks).alias("q"))
               .where((F.col("q.rank") > F.col("before")) & (F.col("q.rank") <= F.col("before") + F.col("held")))
               .groupBy(*[f"_{k}" for k in keys], "_range").agg(F.max("before").alias("before"), F.collect_list("q").alias("qs")))
    order = Window.partitionBy(*keys, "range").orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = (placed.join(holding, [*same, F.col("range") == F.col("_range")])
             .withColumn("upto", F.col("before") + F.sum("c").over(order)).select(*keys, "n", "v", "upto", F.explode("qs").alias("q"))
             .where(F.col("upto") >= F.col("q.rank")))
    return found.groupBy(*keys, "n").agg(*[F.min(F.when(F.col("q.name") == name, F.col("v"))).alias(name) for name in wanted])
