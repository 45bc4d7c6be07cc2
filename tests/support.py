"""Helpers for building small test inputs and comparing results."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tripmart import schemas
from tripmart.plans.expected import expected_sql

Record = dict[str, Any]

NOON = datetime(2025, 7, 10, 12)

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_trip(
    trip_id: int, pickup: datetime | str = NOON, seconds: float = 600, **fields: Any
) -> Record:
    """Build a raw trip record with typical defaults, overridden by ``fields``."""
    start = datetime.fromisoformat(pickup) if isinstance(pickup, str) else pickup
    end = start + timedelta(seconds=seconds)
    return {
        "trip_id": trip_id,
        "vendorid": 2,
        "tpep_pickup_datetime": start,
        "tpep_dropoff_datetime": end,
        "passenger_count": 1,
        "trip_distance": 2.0,
        "ratecodeid": 1,
        "store_and_fwd_flag": "N",
        "pulocationid": 1,
        "dolocationid": 2,
        "payment_type": 1,
        **dict.fromkeys(schemas.AMOUNT_COLUMNS, 0.0),
        "fare_amount": 10.0,
        "total_amount": 10.0,
        "file_month": "2025-07",
        "received_at": end,
        **fields,
    }


def make_correction(
    correction_id: int, record: Record, hour: int = 0, kind: str = "upsert"
) -> Record:
    """Build a trip correction record issued ``hour`` hours after ``NOON``."""
    issued_at = NOON + timedelta(hours=hour)
    return {
        **record,
        "correction_id": correction_id,
        "issued_at": issued_at,
        "change_kind": kind,
    }


def make_arrow_table(
    records: Iterable[Record], column_types: schemas.ColumnTypes
) -> pa.Table:
    schema = pa.schema(
        [(name, _ARROW_TYPES[dtype]) for name, dtype in column_types.items()]
    )
    return pa.Table.from_pylist(list(records), schema)


def df_from_records(
    spark: SparkSession,
    records: Iterable[Record],
    column_types: schemas.ColumnTypes = schemas.RAW_TRIPS,
) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(records, column_types), schemas.to_ddl(column_types)
    )


def df_from_tuples(
    spark: SparkSession, ddl: str, rows: Iterable[Sequence[Any]]
) -> DataFrame:
    """A DataFrame from tuples and a schema such as ``"key int, name string"``."""
    column_types = dict(column.split() for column in ddl.split(","))
    return df_from_records(
        spark, (dict(zip(column_types, row, strict=True)) for row in rows), column_types
    )


def write_parquet(
    path: Path, records: Iterable[Record], column_types: schemas.ColumnTypes
) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(records, column_types), path)
    return str(path)


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in DataFrame order, optionally selecting only ``columns``."""
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def to_multiset(rows: DataFrame | Iterable[Mapping[str, Any]]) -> Counter:
    """Convert rows to a multiset that ignores column order, row order and floating-point noise."""
    records = (
        (row.asDict() for row in rows.collect())
        if isinstance(rows, DataFrame)
        else rows
    )
    return Counter(map(comparable, records))


def comparable(record: Mapping[str, Any]) -> tuple:
    return tuple((name, _normalize_value(record[name])) for name in sorted(record))


def assert_same_rows(
    actual: DataFrame | Iterable[Record], expected: DataFrame | Iterable[Record]
) -> None:
    actual_counts = to_multiset(actual)
    expected_counts = to_multiset(expected)
    unexpected = list((actual_counts - expected_counts).elements())
    missing = list((expected_counts - actual_counts).elements())
    assert not unexpected and not missing, (
        f"{len(unexpected)} unexpected, such as {sorted(unexpected, key=str)[:2]}\n"
        f"{len(missing)} missing, such as {sorted(missing, key=str)[:2]}"
    )


def run_sql(folder: Path | str, statement: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the Parquet tables in ``folder``."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(statement).to_arrow_table()


def expected_rows(folder: Path | str, query_name: str) -> list[Record]:
    """Return a named query's expected rows by running its reference SQL against ``folder``."""
    return run_sql(folder, expected_sql()[query_name]).to_pylist()


def _normalize_value(value: Any) -> Any:
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else float(f"{value:.13g}")
    return tuple(map(_normalize_value, value)) if isinstance(value, list) else value
