"""Seeded pseudo-random draws that depend only on a seed and row keys.

``rand(seed)`` depends on how rows fall into partitions, so a rerun on another
cluster would give other draws. Here every draw is read from the md5 digest of
the text ``seed:purpose:key1:key2...``, so results survive repartitioning,
retries and executor loss. md5 is a built-in in Spark and in SQL engines such
as DuckDB, so the same draws can be recomputed outside Spark to check a job.

A uniform draw is ``(h + 0.5) / 2^52`` where ``h`` is the integer value of the
first 13 hex digits (52 bits) of the digest; a normal draw is Box-Muller over
two uniform draws whose purposes end in ``:u1`` and ``:u2``.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_52 = float(2 ** 52)


def _cols(keys) -> list[Column]:
    return [(F.col(k) if isinstance(k, str) else k).cast("string") for k in keys]


def draw_text(seed: int, purpose: str, *keys) -> Column:
    """The text whose digest gives a draw: ``seed:purpose:key1:...``."""
    return F.concat_ws(":", F.lit(str(int(seed))), F.lit(purpose), *_cols(keys))


def uniform(seed: int, purpose: str, *keys) -> Column:
    """A draw in the open interval (0, 1) from the seed, purpose and keys."""
    h = F.conv(F.substring(F.md5(draw_text(seed, purpose, *keys)), 1, 13), 16, 10).cast("bigint")
    return (h.cast("double") + F.lit(0.5)) / F.lit(_TWO_52)


def normal(seed: int, purpose: str, *keys) -> Column:
    """A standard normal draw (Box-Muller over two uniform draws)."""
    u1 = uniform(seed, purpose + ":u1", *keys)
    u2 = uniform(seed, purpose + ":u2", *keys)
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)


def normal_vector(seed: int, purpose: str, width: Column, *keys) -> Column:
    """An ``array<double>`` of ``width`` independent standard normal draws."""
    return F.transform(F.sequence(F.lit(0), width - 1),
                       lambda axis: normal(seed, purpose, *keys, axis))


def uniform_sql(seed: int, purpose: str, *keys: str) -> str:
    """The same uniform draw as a SQL expression over key expressions ``keys``."""
    text = ", ".join([f"'{int(seed)}'", f"'{purpose}'"] + [f"CAST({k} AS VARCHAR)" for k in keys])
    return (f"((('0x' || substr(md5(concat_ws(':', {text})), 1, 13))::BIGINT + 0.5) "
            f"/ {_TWO_52!r})")


def normal_sql(seed: int, purpose: str, *keys: str) -> str:
    """The same normal draw as a SQL expression over key expressions ``keys``."""
    u1 = uniform_sql(seed, purpose + ":u1", *keys)
    u2 = uniform_sql(seed, purpose + ":u2", *keys)
    return f"(sqrt(-2.0 * ln({u1})) * cos({2.0 * math.pi!r} * {u2}))"
