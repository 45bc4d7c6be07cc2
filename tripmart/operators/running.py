"""Running sums and exact quantiles for groups too large for one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame

from tripmart.functions.sql import aggregate, with_sql_columns


def running_sums(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: str,
    bucket_expr: str,
    columns: Sequence[str],
) -> DataFrame:
    """Add ``running_<column>`` and ``total_<column>`` within each group.

    ``bucket_expr`` is SQL that is non-decreasing in ``order_by``, such as a timestamp's day. Each
    bucket of a group is summed independently, then offset by the totals of the preceding buckets.
    Tied rows all get the same sum, which includes every tie. Group columns must not be null.
    """
    partition_by = ", ".join(group_by)
    # A nullable bucket would add a filter to only one branch below, so the input would be read twice.
    bucketed = with_sql_columns(df, _band=f"coalesce({bucket_expr}, 0)")
    bucket_totals = aggregate(
        bucketed.groupBy(*group_by, "_band"), **{c: f"sum({c})" for c in columns}
    )
    offsets = bucket_totals.selectExpr(
        *group_by,
        "_band",
        *(
            f"sum({c}) OVER (PARTITION BY {partition_by} ORDER BY _band) - {c} AS _to_{c}"
            for c in columns
        ),
        *(f"sum({c}) OVER (PARTITION BY {partition_by}) AS total_{c}" for c in columns),
    )
    window = f"PARTITION BY {partition_by}, _band ORDER BY {order_by}"
    local_sums = with_sql_columns(
        bucketed, **{f"running_{c}": f"sum({c}) OVER ({window})" for c in columns}
    )
    cumulative = with_sql_columns(
        local_sums.join(offsets.hint("merge"), [*group_by, "_band"]),
        **{f"running_{c}": f"running_{c} + _to_{c}" for c in columns},
    )
    return cumulative.drop("_band", *(f"_to_{c}" for c in columns))


def exact_quantiles(
    df: DataFrame,
    group_by: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, Fraction],
    band_width: float,
) -> DataFrame:
    """Return each group's ``size`` and, for each quantile q, the value at rank ceil(q * size).

    Equal values are pre-aggregated before the shuffle, and a task holds at most the distinct
    values in a bucket of width ``band_width``. Null values are ignored.
    """
    counts = aggregate(
        df.filter(f"{value_col} IS NOT NULL").groupBy(*group_by, value_col),
        n="count(*)",
    )
    cumulative = running_sums(
        counts, group_by, value_col, f"floor(DOUBLE({value_col}) / {band_width})", ["n"]
    )
    quantile_exprs = {
        name: f"min({value_col}) FILTER (WHERE running_n * {q.denominator} >= total_n * {q.numerator})"
        for name, q in quantiles.items()
    }
    return aggregate(
        cumulative.groupBy(*group_by), size="max(total_n)", **quantile_exprs
    )
