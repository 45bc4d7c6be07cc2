"""Readers for monthly trip files in the current and legacy schemas."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Container, Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tripmart.functions import numbers
from tripmart.functions.sql import with_sql_columns
from tripmart.schemas import RAW_TRIPS
from tripmart.sources.folder import escape_glob, expand_glob, group_by_schema

# This column exists only in the current schema.
_NEWEST_COLUMN = "cbd_congestion_fee"


def conform_schema(trips: DataFrame) -> DataFrame:
    """Conform known columns to the current names, order and types, without adding missing ones.

    Names are matched case-insensitively. Fractional counts and codes are truncated toward zero,
    and values that do not fit the integer type become null.
    """
    source_columns = {
        name.lower(): (f"`{name}`", dtype) for name, dtype in trips.dtypes
    }
    columns = []
    for name, target_type in RAW_TRIPS.items():
        if name not in source_columns:
            continue
        expr, source_type = source_columns[name]
        if source_type in ("float", "double") and target_type in ("int", "bigint"):
            expr = numbers.truncate_to_integer(expr)
        columns.append(f"try_cast({expr} AS {target_type}) AS {name}")
    return trips.selectExpr(*columns)


def read_trips(spark: SparkSession, *paths: str) -> DataFrame:
    """Read Parquet trip files with the union of their known columns.

    Each path is a file, a folder or a glob. Every file is read with its own schema.
    """
    return _union(_scan_by_schema(spark, paths))


def read_trip_history(spark: SparkSession, *paths: str) -> DataFrame:
    """Read current and legacy trip files with all current columns, plus a ``layout`` column.

    Missing columns are null rather than 0, to tell a fee that did not exist yet from a waived one.
    """
    history = _union(
        with_sql_columns(
            df, layout="'current'" if _NEWEST_COLUMN in df.columns else "'legacy'"
        )
        for df in _scan_by_schema(spark, paths)
    )
    present = set(history.columns)
    columns = (
        n if n in present else f"CAST(NULL AS {t}) AS {n}" for n, t in RAW_TRIPS.items()
    )
    return history.selectExpr("layout", *columns)


def _scan_by_schema(spark: SparkSession, patterns: Sequence[str]) -> list[DataFrame]:
    """Return one scan per distinct file schema and base path, however many months share them."""
    if not patterns:
        raise ValueError("Name at least one trip file")
    roots = {path for pattern in patterns for path in expand_glob(spark, pattern)}
    file_groups = defaultdict(list)
    for schema_id, files in enumerate(group_by_schema(spark, patterns)):
        for file in files:
            file_groups[schema_id, _find_partition_base_path(file, roots)].append(
                escape_glob(file)
            )
    if not file_groups:
        raise FileNotFoundError(f"No trip file lies in {', '.join(patterns)}")
    return [
        conform_schema(
            spark.read.options(**({"basePath": root} if root else {})).parquet(*files)
        )
        for (_, root), files in file_groups.items()
    ]


def _find_partition_base_path(file: str, roots: Container[str]) -> str | None:
    """Return a file's input root if it is partitioned (e.g. ``file_month=2025-07``), else None."""
    root, is_partitioned = file, False
    while root and root not in roots:
        root, _, name = root.rpartition("/")
        is_partitioned |= "=" in name
    return root if is_partitioned else None


def _union(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)
