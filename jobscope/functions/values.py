"""Reading values and node names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A finite decimal number: optional sign, digits with an optional fraction
#: (or a bare fraction), and an optional exponent. Anything else is not a value.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

#: A compute node is ``node`` followed by its number.
COMPUTE_NODE_PATTERN = r"^node([0-9]+)$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_value(c: str | Column) -> Column:
    """Trimmed text that is a finite decimal number as a double, else NULL.

    ``n/a``, empty text, ``NaN``, ``-`` and ``ERR`` all give NULL; NaN never
    appears in the result.
    """
    return finite(parse_decimal(c))


def parse_decimal(c: str | Column) -> Column:
    """Like :func:`parse_value`, but a number too large for a double is infinite.

    Where values are aggregated, :func:`finite` can follow that, so the text is matched once.
    """
    t = F.trim(_col(c))
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def finite(v: Column) -> Column:
    """``v`` if it is a finite number, else NULL."""
    return F.when(~F.isnan(v) & (F.abs(v) != F.lit(float("inf"))), v)


def node_id_of(node: str | Column) -> Column:
    """The number of a compute node name (``node07`` gives 7), else NULL."""
    digits = F.regexp_extract(_col(node), COMPUTE_NODE_PATTERN, 1)
    return F.when(digits != "", digits.cast("bigint"))


def node_name(node_id: str | Column, width: int = 2) -> Column:
    """The name of a compute node: ``node`` and its number, padded with zeros to ``width`` digits at least."""
    digits = _col(node_id).cast("string")
    return F.concat(F.lit("node"), F.when(F.length(digits) < width, F.lpad(digits, width, "0")).otherwise(digits))


def is_compute_node(node: str | Column) -> Column:
    return _col(node).rlike(COMPUTE_NODE_PATTERN)


def block_position(node_id: str | Column, block: int = 45) -> Column:
    """Position of a node inside its block of ``block`` nodes, from 1."""
    return F.pmod(_col(node_id) - 1, F.lit(block)) + 1
