"""Large trip fact partitions are split into files by pickup location; small ones are not split."""

from __future__ import annotations

from collections import Counter

import pytest

from tests.support import (
    assert_same_rows,
    make_correction,
    df_from_records,
    df_from_tuples,
    make_trip,
    collect_tuples,
)
from tripmart.runtime import session_setting
from tripmart.schemas import TAXI_ZONES, TRIP_CORRECTIONS, to_ddl
from tripmart.warehouse import facts, increments, layout, load, model
from tripmart.warehouse.corrections import correct_warehouse
from tripmart.warehouse.staging import stage_trips

ZONES = range(1, 41)
BUSY_ZONE = 20
# Skewed data: a third of the trips start in one zone, and a few have outlier dates.
TRIPS = [
    *(
        make_trip(n, pulocationid=ZONES[n % len(ZONES)] if n % 3 else BUSY_ZONE)
        for n in range(1200)
    ),
    *(make_trip(year, f"{year}-01-01") for year in range(2020, 2024)),
]


@pytest.fixture
def zones(spark):
    return df_from_tuples(
        spark, to_ddl(TAXI_ZONES), [(n, "B", f"zone {n:02d}", "S") for n in ZONES]
    )


@pytest.fixture(autouse=True)
def many_tasks(spark):
    """Disable AQE coalescing to mimic a cluster, where partitions are too large to be merged."""
    with session_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        yield


def count_files_per_location(store) -> Counter:
    day_df = store.snapshot().read(model.FACT_TRIP, {20250710})
    location_files = set(
        collect_tuples(day_df.selectExpr("pickup_location_key", "input_file_name()"))
    )
    return Counter(location for location, _ in location_files)


def test_large_partition_keeps_each_location_in_one_file(
    spark, zones, store, monkeypatch
):
    monkeypatch.setattr(layout, "ROWS_PER_FILE", 150)
    raw_df = df_from_records(spark, TRIPS)

    increments.load_month(store, raw_df, zones, "2025-07")

    day_df = store.snapshot().read(model.FACT_TRIP, {20250710})
    bucket_expr = layout.get_trip_layout(store.snapshot()).partitioning.stretch
    location_buckets = collect_tuples(
        day_df.selectExpr("pickup_location_key", bucket_expr)
    )
    buckets_in_key_order = [bucket for _, bucket in sorted(set(location_buckets))]
    (largest_bucket, _), (_, second_largest_size) = Counter(
        bucket for _, bucket in location_buckets
    ).most_common(2)
    assert (
        buckets_in_key_order == sorted(buckets_in_key_order)
        and second_largest_size <= 170
    )
    assert {
        location for location, bucket in location_buckets if bucket == largest_bucket
    } == {BUSY_ZONE}
    assert len(day_df.inputFiles()) >= 3 and set(
        count_files_per_location(store).values()
    ) == {1}
    dimension_dfs = {table: store.read(table) for table in model.DIMENSIONS}
    assert_same_rows(
        store.read(model.FACT_TRIP),
        facts.fact_trip(stage_trips(raw_df, zones), dimension_dfs),
    )

    deletes = [make_correction(n, TRIPS[n], kind="delete") for n in range(60)]
    correct_warehouse(store, df_from_records(spark, deletes, TRIP_CORRECTIONS), zones)

    corrected_df = store.snapshot().read(model.FACT_TRIP, {20250710})
    assert corrected_df.count() == 1140 and len(corrected_df.inputFiles()) == len(
        day_df.inputFiles()
    )
    assert set(count_files_per_location(store).values()) == {1}


def test_small_partition_is_written_as_one_file(spark, zones, store):
    load.load_trip_fact(store, stage_trips(df_from_records(spark, TRIPS), zones))

    assert len(store.snapshot().read(model.FACT_TRIP, {20250710}).inputFiles()) == 1
