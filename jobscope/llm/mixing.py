"""Mix sources to target weights by weighted fair queueing, in DataFrame functions only.

Each source is a queue of its documents in a shuffled order. A document's
virtual finish time is the number of words its source has served up to its end,
divided by the source's target. Documents are served in the order of that time
until the budget is spent; since the targets add up to the budget, this is when
every source has reached time 1. A source whose target is beyond its size
starts over, up to :data:`PASSES` times in all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobscope.operators.common import running_sums

#: How often the whole of a source may be used.
PASSES = 3
#: Weights of the sources in the order of their names, repeating.
WEIGHTS = (5, 2, 1)
#: Leading bits of the shuffle key that cut a source into pieces summed on their own.
_CHUNK_BITS = 12


def word_count(text: Column) -> Column:
    """Runs of anything but ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sized: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """Per source: ``place`` among the names (null last), ``source_size`` and ``target``.

    The targets share the total size by weight. One that would exceed
    :data:`PASSES` times its source stops there, and the others share the rest:
    with sources in the order in which they reach their limits, there is one
    level of words per weight at which all of the total is given out.
    """
    named = Window.orderBy(F.col("source").asc_nulls_last())
    sources = (sized.groupBy("source").agg(F.sum("size").alias("source_size"))
               .withColumn("place", F.row_number().over(named) - 1)
               .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)),
                                                  (F.col("place") % len(weights) + 1).cast("int")))
               .withColumn("limit", F.col("source_size") * PASSES))
    filling = Window.orderBy(F.col("limit") / F.col("weight"), "place")
    before, everything = filling.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    levels = sources.withColumn(
        "level", (F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0)))
        / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))))
    fits = F.min(F.when(F.col("level") * F.col("weight") <= F.col("limit"),
                        F.struct(F.col("limit") / F.col("weight"), "place", "level")))
    return levels.withColumn("level", fits.over(everything)["level"]).select(
        "source", "place", "source_size",
        F.least(F.col("limit").cast("double"), F.col("level") * F.col("weight")).alias("target"))


def schedule(docs: DataFrame, size: Column, weights: tuple[int, ...] = WEIGHTS, seed: int = 0) -> DataFrame:
    """Add to each document what the mix takes of it, and sort the documents into the mix.

    Added, in place of columns of the same names: ``size`` (words), ``source_size``,
    ``target``, ``taken`` (words taken, repeats counted; the document being served
    when its source's share is spent is cut there), and ``virtual_finish``. The
    order within a source is a hash of ``doc_id`` and ``seed``, so reruns agree.
    Documents without words take no part and have ``taken`` 0.
    """
    sized = docs.withColumn("size", size)
    targets = source_targets(sized.select("source", "size"), weights)
    targets = targets.select(F.col("source").alias("_source"), "place", "source_size", "target")
    rest = [c for c in sized.columns if c not in ("place", "source_size", "target", "taken", "virtual_finish")]
    queued = (sized.select(*rest).join(targets, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
              .withColumn("_turn", F.xxhash64(F.lit(seed), "doc_id")))
    served = running_sums(queued, ["place"], ["_turn", "doc_id", "size"],
                          F.shiftright("_turn", 64 - _CHUNK_BITS), {"_before": F.col("size")}, inclusive=False)
    share = F.round("target").cast("long")
    taken = sum((F.greatest(F.lit(0), F.least(F.col("size"), share - F.col("_before") - F.col("source_size") * p))
                 for p in range(PASSES)), F.lit(0))
    finish = (F.col("_before") + F.col("size")) / F.greatest(F.col("target"), F.lit(1.0))
    return (served.withColumn("taken", taken.cast("long")).withColumn("virtual_finish", finish)
            .drop("place", "_turn", "_before").orderBy("virtual_finish", "doc_id"))
