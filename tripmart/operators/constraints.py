"""Integrity checks that count constraint violations, since Parquet enforces no constraints.

Each table is scanned once regardless of the number of keys, and all keys share the same shuffles.
Map-side partial aggregation prevents hot keys from causing skew. Every check returns one row per
constraint, even for an empty table.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame

from tripmart.functions.sql import aggregate, literal
from tripmart.operators.skew import join_lookup

_INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")


class Key(NamedTuple):
    """A single-column or composite key of a table.

    For a pre-aggregated table, ``weight`` names the column holding each row's source row count.
    """

    rows: DataFrame
    columns: Sequence[str]
    weight: str = "1L"

    @property
    def is_integer(self) -> bool:
        return (
            len(self.columns) == 1
            and dict(self.rows.dtypes)[self.columns[0]] in _INTEGER_TYPES
        )


def check_unique_keys(keys: Mapping[str, Key]) -> DataFrame:
    """Count unique key violations.

    Per ``key_name``: ``null_rows`` counts rows with a null in the key (exempt from the check),
    ``checked_rows`` the remaining rows, ``repeated_keys`` the duplicated key values, and
    ``surplus_rows`` the rows that deduplication would remove.
    """
    return _aggregate_constraint_counts(
        {name: [key] for name, key in keys.items()},
        null_rows="sum(IF(number IS NULL, uses, 0))",
        checked_rows="sum(IF(number IS NULL, 0, uses))",
        repeated_keys="count_if(number IS NOT NULL AND uses > 1)",
        surplus_rows="sum(IF(number IS NULL, 0, uses - 1))",
    )


def check_foreign_keys(foreign_keys: Mapping[str, tuple[Key, Key]]) -> DataFrame:
    """For each (child, parent) pair, count child rows whose key is null or not in the parent.

    Per ``key_name``: ``checked_rows``, ``orphan_rows`` and ``missing_members`` (the number of
    distinct orphan keys).
    """
    is_orphan = "uses > 0 AND (number IS NULL OR NOT is_member)"
    return _aggregate_constraint_counts(
        foreign_keys,
        checked_rows="sum(uses)",
        orphan_rows=f"sum(IF({is_orphan}, uses, 0))",
        missing_members=f"count_if({is_orphan})",
    )


def count_violations(
    df: DataFrame, allowed_values: Mapping[str, DataFrame], required_cols: Sequence[str]
) -> DataFrame:
    """Return one row with the orphan count per foreign key and null count per required column.

    ``allowed_values`` maps each foreign key column to a persisted single-column reference table.
    This is a cheap load-time validation: one scan with lookup joins and no row fan-out.
    """
    for column, values in allowed_values.items():
        lookup = values.toDF(column).selectExpr(column, f"true AS has_{column}")
        df = join_lookup(df, lookup, [column])
    return aggregate(
        df,
        **{column: f"count_if(has_{column} IS NULL)" for column in allowed_values},
        **{column: f"count_if({column} IS NULL)" for column in required_cols},
    )


def check_unique_ids(df: DataFrame, column: str) -> DataFrame:
    """Return ``row_count`` and ``broken_rows``, the number of null or duplicate integer ids.

    Ids are packed into 64-bit bitmaps, so sequential ids shuffle 1/64 as much data as in
    ``check_unique_keys``. For sparse ids, the shuffle is at most the same size.
    """
    bitmap_counts = aggregate(
        df.selectExpr(
            f"shiftright({column}, 6) AS word", f"INT({column} & 63) AS bit"
        ).groupBy("word"),
        uses="count(*)",
        ids="nvl(bit_count(bit_or(shiftleft(1L, bit))), 0)",
    )
    return aggregate(
        bitmap_counts,
        row_count="nvl(sum(uses), 0)",
        broken_rows="nvl(sum(uses - ids), 0)",
    )


def check_columns(df: DataFrame, max_widths: Mapping[str, int | None]) -> DataFrame:
    """Count nulls in required columns and strings that exceed their maximum character length."""
    check_exprs = (f"""named_struct(
            'column_name', {literal(column)},
            'max_width', INT({literal(width)}),
            'checked_rows', count(*),
            'null_rows', count(*) - count({column}),
            'too_long_rows', {'0L' if width is None else f'count_if(length({column}) > {width})'}
        )""" for column, width in max_widths.items())
    return aggregate(df, findings=f"array({', '.join(check_exprs)})").selectExpr(
        "inline(findings)"
    )


def _aggregate_constraint_counts(
    constraints: Mapping[str, Sequence[Key]], **agg_exprs: str
) -> DataFrame:
    """Count occurrences of each key value, then apply ``agg_exprs`` per constraint.

    For each value, ``uses`` is its row count in the first key and ``is_member`` is whether it
    exists in the second (parent) key. ``number`` is null if and only if any key column is null.
    """
    all_integer = all(key.is_integer for keys in constraints.values() for key in keys)
    value_cols = ["number"] if all_integer else ["number", "text"]
    tables: dict[int, tuple[DataFrame, list[str]]] = {}
    for position, keys in enumerate(constraints.values()):
        for key_index, key in enumerate(keys):
            _, entries = tables.setdefault(id(key.rows), (key.rows, []))
            weight = key.weight if key_index == 0 else "0L"
            entries.append(
                ", ".join([str(position), weight, *_encode_key(key)[: len(value_cols)]])
            )

    columns = ", ".join(["position", "uses", *value_cols])
    scans = [
        df.selectExpr(f"stack({len(entries)}, {', '.join(entries)}) AS ({columns})")
        for df, entries in tables.values()
    ]
    # Add a zero-weight null placeholder per constraint so that empty tables still produce a row.
    placeholders = scans[0].sparkSession.range(len(constraints), numPartitions=1)
    scans.append(
        placeholders.selectExpr("INT(id)", "0L", *("NULL" for _ in value_cols))
    )

    value_counts = aggregate(
        reduce(DataFrame.union, scans).groupBy("position", *value_cols),
        uses="sum(uses)",
        is_member="min(uses) = 0",
    )
    names = ", ".join(map(literal, constraints))
    return aggregate(value_counts.groupBy("position"), **agg_exprs).selectExpr(
        f"array({names})[position] AS key_name", *agg_exprs
    )


def _encode_key(key: Key) -> tuple[str, str]:
    """Encode a key as (number, text) SQL expressions, length-prefixing text to avoid collisions."""
    if key.is_integer:
        return f"BIGINT({key.columns[0]})", "''"
    all_not_null = " AND ".join(f"{column} IS NOT NULL" for column in key.columns)
    parts = ", ".join(
        f"octet_length(STRING({c})), ':', STRING({c})" for c in key.columns
    )
    return f"IF({all_not_null}, 0L, NULL)", f"concat({parts})"
