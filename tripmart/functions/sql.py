"""Helpers for building SQL expression strings and applying them to DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

Value = str | int | float | date | None


def literal(value: Value) -> str:
    """Render a Python value as a SQL literal, escaping quotes and backslashes in strings."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        # Escape dollar signs to prevent Spark's ${...} variable substitution.
        return (
            "'"
            + value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
            + "'"
        )
    if isinstance(value, date):
        return f"DATE '{value}'"
    if isinstance(value, float):
        return f"DOUBLE('{value}')"
    return str(value)


def look_up(column: str, mapping: Mapping[Value, Value], default: Value = None) -> str:
    """Build a CASE expression that maps a column's values through a small static lookup."""
    branches = " ".join(
        f"WHEN {literal(k)} THEN {literal(v)}" for k, v in mapping.items()
    )
    return f"CASE {column} {branches} ELSE {literal(default)} END"


def with_sql_columns(rows: DataFrame, /, **columns: str) -> DataFrame:
    """Add or replace columns, each given as a SQL expression over the existing ones."""
    existing_cols = rows.columns
    existing_exprs = (
        {"*": "*"}
        if columns.keys().isdisjoint(existing_cols)
        else {c: f"`{c}`" for c in existing_cols}
    )
    derived_exprs = {name: f"{expr} AS `{name}`" for name, expr in columns.items()}
    return rows.selectExpr(*(existing_exprs | derived_exprs).values())


def aggregate(grouped_data: GroupedData | DataFrame, /, **columns: str) -> DataFrame:
    """Compute named aggregations, each given as a SQL expression."""
    return grouped_data.agg(
        *(F.expr(f"{expr} AS {name}") for name, expr in columns.items())
    )


def make_literal_df(
    spark: SparkSession, columns: Sequence[str], rows: Iterable[Sequence[Value]]
) -> DataFrame:
    """Build a small DataFrame from an inline VALUES table, so the optimizer knows its size."""
    values = ", ".join(f"({', '.join(map(literal, row))})" for row in rows)
    return spark.sql(
        f"SELECT * FROM VALUES {values} AS constants({', '.join(columns)})"
    )
