"""Top-k and Pareto ranking."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame

from tripmart.functions import numbers
from tripmart.functions.sql import with_sql_columns
from tripmart.operators.skew import salt_sql


def top_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: str, k: int
) -> DataFrame:
    """Return the top ``k`` rows per group by a SQL ordering, with a 1-based rank in ``place``.

    Spark's window group limit keeps only a group's top ``k`` rows per input partition before the
    shuffle, which limits skew. If ``k`` exceeds the threshold for that rule, groups are salted.
    """

    def select_top_k(candidates: DataFrame, *partition_by: str) -> DataFrame:
        window = f"PARTITION BY {', '.join(partition_by)} ORDER BY {order_by}"
        return with_sql_columns(
            candidates, place=f"row_number() OVER ({window})"
        ).filter(f"place <= {k}")

    if k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = select_top_k(df, *group_by, salt_sql(", ".join(df.columns)))
    return select_top_k(df, *group_by)


def first_per_group(df: DataFrame, group_by: Sequence[str], order_by: str) -> DataFrame:
    """Return the first row per group by a SQL ordering."""
    return top_per_group(df, group_by, order_by, 1).drop("place")


def pareto(
    totals: DataFrame, label_col: str, measure_col: str, max_share: Decimal
) -> DataFrame:
    """Return the top members whose cumulative share of a decimal measure is at most ``max_share``.

    ``totals`` has one row per dimension member. The member that crosses the threshold is
    excluded. Adds ``share_pct`` and ``cum_share_pct``, which are rounded only after filtering.
    """
    window = f"ORDER BY {measure_col} DESC, {label_col} ROWS UNBOUNDED PRECEDING"
    cumulative = with_sql_columns(
        totals,
        running=f"sum({measure_col}) OVER ({window})",
        whole=f"sum({measure_col}) OVER ()",
    )
    top_members = cumulative.filter(
        f"whole <> 0 AND IF(whole > 0, running, -running) <= abs(whole) * {max_share}BD"
    )
    return top_members.selectExpr(
        *totals.columns,
        f"{numbers.percent(measure_col, 'whole')} AS share_pct",
        f"{numbers.percent('running', 'whole')} AS cum_share_pct",
    )
