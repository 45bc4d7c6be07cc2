"""Exact-size sampling that is deterministic for a seed, regardless of row order or partitioning."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from tripmart.functions.sql import aggregate, with_sql_columns
from tripmart.operators.numbering import freeze_order, number_rows
from tripmart.operators.ranking import top_per_group
from tripmart.operators.skew import join_lookup
from tripmart.runtime import checkpoint, materialize

_HASH_RANGE = 2**63


def sample_exactly(
    rows: DataFrame, size: int, seed: int, id_cols: Sequence[str]
) -> DataFrame:
    """Sample ``size`` rows uniformly without replacement, or return all rows if there are fewer.

    Selects the rows with the lowest seeded hash of ``id_cols``. Only candidates under a hash
    threshold are shuffled. If there are too few, the threshold is raised and the selection is
    retried, so the result always matches that of a full sort.
    """
    _check_size(size)
    population = rows.count()
    if population <= size:
        return rows
    hashed = _with_sample_hash(rows, seed, id_cols)
    expected = _expected_candidates(size)
    while True:
        candidates = hashed.filter(_candidate_predicate(expected, str(population)))
        ordered = freeze_order(candidates, "_ticket", *id_cols)
        if ordered.count() >= size:
            sample = number_rows(ordered, "_place").filter(f"_place <= {size}")
            return sample.drop("_ticket", "_place")
        expected *= 2


def sample_strata(
    rows: DataFrame, strata: Sequence[str], size: int, seed: int, id_cols: Sequence[str]
) -> DataFrame:
    """Sample up to ``size`` rows per stratum, using the same method as ``sample_exactly``.

    Adds the stratum's ``population`` and each row's sampling ``weight``. Stratum columns must
    not be null.
    """
    _check_size(size)
    populations = materialize(aggregate(rows.groupBy(*strata), population="count(*)"))
    target_count = (
        aggregate(populations, due=f"coalesce(sum(least(population, {size})), 0)")
        .first()
        .due
    )
    hashed = join_lookup(
        _with_sample_hash(rows, seed, id_cols), populations, strata, "inner"
    )
    order_by = ", ".join(["_ticket", *id_cols])
    expected = _expected_candidates(size)
    while True:
        candidates = hashed.filter(_candidate_predicate(expected, "population"))
        sample = checkpoint(
            top_per_group(candidates, strata, order_by, size).drop("_ticket", "place")
        )
        if sample.count() >= target_count:
            return with_sql_columns(
                sample, weight=f"population / least(population, {size})"
            )
        if populations.filter(f"population > {expected}").isEmpty():
            raise ValueError(f"Cannot sample rows with a null in {', '.join(strata)}")
        expected *= 2


def _check_size(size: int) -> None:
    if size < 1:
        raise ValueError(f"A sample needs at least one row, not {size}")


def _with_sample_hash(rows: DataFrame, seed: int, id_cols: Sequence[str]) -> DataFrame:
    return with_sql_columns(
        rows, _ticket=f"shiftrightunsigned(xxhash64({seed}L, {', '.join(id_cols)}), 1)"
    )


def _expected_candidates(size: int) -> int:
    """Return an oversampled candidate count whose chance of yielding under ``size`` is < 1e-6."""
    return math.ceil(size + 5 * math.sqrt(size) + 15)


def _candidate_predicate(expected: int, population: str) -> str:
    return f"_ticket / {_HASH_RANGE}D <= {expected} / {population}"
