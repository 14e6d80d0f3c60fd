"""Compressed host lists of the batch scheduler."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def expand_host_list(nodes: str | Column, prefix: str = "node") -> Column:
    """Node numbers of a compressed host list, as ``array<bigint>``.

    Spaces and every ``prefix`` are removed, then brackets; the rest splits on
    commas. A part ``N`` gives N and ``A-B`` gives A..B when A <= B, nothing
    when A > B. ``node[10,15-18]`` and ``[node10, node15-18]`` both give
    10, 15, 16, 17, 18. Parts that are neither give nothing.
    """
    c = F.col(nodes) if isinstance(nodes, str) else nodes
    cleaned = F.regexp_replace(F.regexp_replace(F.regexp_replace(c, " ", ""), prefix, ""),
                               r"[\[\]]", "")
    parts = F.split(cleaned, ",")

    def one(part: Column) -> Column:
        lo = F.regexp_extract(part, r"^([0-9]+)-([0-9]+)$", 1).cast("bigint")
        hi = F.regexp_extract(part, r"^([0-9]+)-([0-9]+)$", 2).cast("bigint")
        return (F.when(part.rlike(r"^[0-9]+$"), F.array(part.cast("bigint")))
                .when(part.rlike(r"^[0-9]+-[0-9]+$") & (lo <= hi), F.sequence(lo, hi))
                .otherwise(F.array().cast("array<bigint>")))

    return F.array_distinct(F.flatten(F.transform(parts, one)))
