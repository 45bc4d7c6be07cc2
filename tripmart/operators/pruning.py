"""Pushdown predicates that let a file scan skip rows a downstream join would discard."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, shiftright

_MAX_RANGES = 32
_BUCKET_BITS = 20
_MAX_BUCKETS = 4096


def build_range_predicate(
    column: str,
    ranges: Iterable[tuple[int, int]],
    format_bound: Callable[[str], str] = str,
) -> str:
    """Build a SQL predicate covering the inclusive ranges that Parquet statistics can evaluate.

    Ranges are merged across the smallest gaps until at most ``_MAX_RANGES`` remain, so the
    predicate may also match values between them.
    """
    merged: list[list[int]] = []
    for low, high in sorted(ranges):
        if merged and low <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], high)
        else:
            merged.append([low, high])
    if not merged:
        return "false"
    indices_by_gap = sorted(
        range(1, len(merged)), key=lambda i: merged[i - 1][1] - merged[i][0]
    )
    splits = [0, *sorted(indices_by_gap[: _MAX_RANGES - 1]), len(merged)]
    bounds = (
        (f"{merged[start][0]}L", f"{merged[end - 1][1]}L")
        for start, end in pairwise(splits)
    )
    return " OR ".join(
        f"{column} BETWEEN {format_bound(low)} AND {format_bound(high)}"
        for low, high in bounds
    )


def build_id_predicate(df: DataFrame, column: str) -> str:
    """Build a SQL predicate that matches all values of an integer column and few distant ones."""
    bucket = pmod(shiftright(column, _BUCKET_BITS), lit(_MAX_BUCKETS))
    bounds = df.dropna(subset=column).groupBy(bucket).agg(F.min(column), F.max(column))
    return build_range_predicate(column, (row[1:] for row in bounds.collect()))
