"""Helpers shared by operators: size-checked broadcast and distributed ranking."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructField, StructType

#: Largest size in bytes a side may have to be broadcast to every task.
BROADCAST_BYTES = 100 << 20


def row_bytes(df: DataFrame) -> Column:
    """About how many bytes a row of ``df`` takes: 8 a column, and what strings and nested values hold."""
    def held(field: StructField) -> Column:
        value = F.col(f"`{field.name}`")
        if isinstance(field.dataType, (ArrayType, MapType, StructType)):
            value = F.to_json(value)
        elif not isinstance(field.dataType, (StringType, BinaryType)):
            return F.lit(8)
        return F.coalesce(F.octet_length(value), F.lit(0)) + 8
    return sum(map(held, df.schema), F.lit(16)).cast("long")


def small_side(df: DataFrame, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast if its rows take at most ``max_bytes``.

    The check runs one job over ``df``, added up per task. Beyond the limit the
    frame is returned unchanged and the planner falls back to a shuffled join
    (adaptive execution may still broadcast it if its runtime size is small).
    """
    size = df.select(row_bytes(df).alias("size")).agg(F.sum("size")).first()[0] or 0
    return F.broadcast(df) if size <= max_bytes else df


def join_null_safe(left: DataFrame, right: DataFrame, cols: list[str], how: str = "inner",
                   right_cols: list[str] | None = None) -> DataFrame:
    """Join on ``cols`` with NULL equal to NULL, keeping one copy of each key.

    The right side's keys are renamed first, so frames derived from one
    another join without ambiguous references. The planner still treats
    null-safe equalities as hash keys.
    """
    renamed = right
    for i, c in enumerate(cols):
        renamed = renamed.withColumnRenamed(c, f"_jk{i}")
    cond = None
    for i, c in enumerate(cols):
        e = F.col(c).eqNullSafe(F.col(f"_jk{i}"))
        cond = e if cond is None else cond & e
    out = left.join(renamed, cond, how)
    if how in ("left_semi", "left_anti"):
        return out
    return out.drop(*[f"_jk{i}" for i in range(len(cols))])


def chunked(df: DataFrame, part: list[str], chunk: Column) -> DataFrame:
    """Add ``_group``, the keys and the chunk as one value.

    A struct is never NULL itself and equals another with NULLs in the same
    places, so one plain equality joins on it and the windows use the same
    partitioning: full rows are shuffled once.
    """
    return df.withColumn("_group", F.struct(*part, chunk.alias("_chunk")))


def earlier_chunks(part: list[str]) -> WindowSpec:
    """The chunks of the same keys before the current one, over one row per ``_group``."""
    return (Window.partitionBy(*[F.col(f"_group.{c}") for c in part]).orderBy("_group._chunk")
            .rowsBetween(Window.unboundedPreceding, -1))


def ranked(df: DataFrame, part: list[str], order: list[Column | str], chunk: Column,
           name: str = "pos", limit: int | None = None) -> DataFrame:
    """Add ``name``: the 0-based position of each row within ``part`` by ``order``.

    A plain window would put a whole partition group in one task. Here rows are
    first cut into ``chunk`` ranges (``chunk`` must grow with the leading order
    column, so chunk order agrees with row order); each chunk is numbered on
    its own, and chunks are offset by the row counts of earlier chunks, which
    come from a small aggregate. No task holds more than one chunk of a group.
    With ``limit`` only rows at positions below it are kept, and chunks that
    start at or beyond it are dropped before any row is numbered.
    """
    keyed = chunked(df, part, chunk)
    counts = keyed.groupBy("_group").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(F.col("_group").alias("_of"),
                            F.coalesce(F.sum("_n").over(earlier_chunks(part)), F.lit(0)).alias("_offset"))
    if limit is not None:
        offsets = offsets.where(F.col("_offset") < limit)
    joined = keyed.join(offsets, F.col("_group") == F.col("_of"))
    inner = Window.partitionBy("_group").orderBy(*order)
    out = joined.withColumn(name, F.row_number().over(inner) - 1 + F.col("_offset"))
    if limit is not None:
        out = out.where(F.col(name) < limit)
    return out.drop("_group", "_of", "_offset")


def running_sums(df: DataFrame, part: list[str], order: list[Column | str], chunk: Column,
                 values: dict[str, Column], inclusive: bool = True) -> DataFrame:
    """Add a running total of each ``values`` expression within ``part`` by ``order``.

    Works like :func:`ranked`: rows are cut into ``chunk`` ranges (``chunk``
    must not decrease along ``order``), each chunk is summed on its own, and a
    small aggregate of chunk totals gives each chunk its starting offsets. A
    group of any size is spread over as many tasks as it has chunks. With
    ``inclusive`` a row's own value is part of its total; otherwise only the
    rows before it count.
    """
    keyed = chunked(df, part, chunk)
    for name, expr in values.items():
        keyed = keyed.withColumn(f"_v_{name}", expr)
    totals = keyed.groupBy("_group").agg(*[F.sum(f"_v_{name}").alias(f"_t_{name}") for name in values])
    w = earlier_chunks(part)
    offsets = totals.select(F.col("_group").alias("_of"), *[
        F.coalesce(F.sum(f"_t_{name}").over(w), F.lit(0)).alias(f"_o_{name}") for name in values])
    joined = keyed.join(offsets, F.col("_group") == F.col("_of"))
    upper = Window.currentRow if inclusive else -1
    inner = Window.partitionBy("_group").orderBy(*order).rowsBetween(Window.unboundedPreceding, upper)
    for name in values:
        joined = joined.withColumn(
            name, F.coalesce(F.sum(f"_v_{name}").over(inner), F.lit(0)) + F.col(f"_o_{name}"))
    return joined.drop("_group", "_of", *[f"_v_{n}" for n in values], *[f"_o_{n}" for n in values])
