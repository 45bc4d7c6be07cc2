"""Gap filling for sparse series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tripmart.functions.sql import with_sql_columns


def fill_series(
    df: DataFrame, key: Sequence[str], position_col: str, positions: range
) -> DataFrame:
    """Add each key's missing rows for ``positions``, with 0 in all other columns.

    ``df`` must have at most one row per key and position, and none outside ``positions``. Each row
    is exploded to fill the gap after it, so the input is read once and no grid join is needed.
    """
    window = f"(PARTITION BY {', '.join(key)} ORDER BY {position_col})"
    spans = with_sql_columns(
        df,
        _from=f"IF(lag({position_col}) OVER {window} IS NULL, {positions[0]}, {position_col})",
        _to=f"coalesce(lead({position_col}) OVER {window} - {positions.step}, {positions[-1]})",
    )
    filled = with_sql_columns(
        spans, _at=f"explode(sequence(_from, _to, {positions.step}))"
    )
    measures = (column for column in df.columns if column not in (*key, position_col))
    return filled.selectExpr(
        *key,
        f"_at AS {position_col}",
        *(f"IF(_at = {position_col}, {m}, 0) AS {m}" for m in measures),
    )
