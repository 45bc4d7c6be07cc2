"""Tests for full and monthly loads: validation, failure recovery and idempotency."""

from __future__ import annotations

import zlib
from contextlib import contextmanager
from pathlib import Path

import pytest

from tests.support import (
    assert_same_rows,
    df_from_records,
    df_from_tuples,
    make_trip,
    collect_tuples,
    write_parquet,
)
from tripmart.plans.quality import check_fact_values
from tripmart.schemas import (
    PROCESSED_FIELDS,
    PROCESSED_TRIPS,
    RAW_TRIPS,
    TAXI_ZONES,
    to_ddl,
)
from tripmart.sources.store import MissingTableError
from tripmart.warehouse import dimensions, increments, load, model, quality
from tripmart.warehouse.staging import stage_trips
from tripmart.warehouse.star import Warehouse


class SimulatedFailure(Exception):
    pass


@contextmanager
def stopping_at(module, step: str):
    """Patch the given step to raise SimulatedFailure and assert that the block raises it."""

    def raise_failure(*args, **kwargs):
        raise SimulatedFailure

    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedFailure):
        patch.setattr(module, step, raise_failure)
        yield


@pytest.fixture
def zones(awkward):
    return awkward.zones()


def test_failed_build_resumes_from_delivery_unless_input_changed(
    spark, awkward, store, tmp_path
):
    landing_dir = tmp_path / "landing"
    write_parquet(
        landing_dir / "a.parquet",
        [make_trip(1), make_trip(2, passenger_count=None)],
        RAW_TRIPS,
    )

    def run_build():
        return load.build_warehouse(
            spark, [str(landing_dir)], awkward.path("taxi_zones"), store.path
        )

    with stopping_at(load, "write_dimensions"):
        run_build()
    write_parquet(
        landing_dir / "b.parquet", [make_trip(3), make_trip(4, seconds=0)], RAW_TRIPS
    )
    with stopping_at(load, "validate"):
        run_build()
    with pytest.raises(MissingTableError):
        Warehouse.open(spark, store.path)
    counts = run_build().row_counts

    assert len(list(Path(store.path, "deliveries").iterdir())) == 2
    stages = (
        "read",
        "dropped",
        "written",
        "stg_trip",
        "fact_trip",
        "fact_daily_zone_vendor",
    )
    assert [counts[stage] for stage in stages] == [4, 1, 3, 2, 2, 1]


def test_csv_reload_overwrites_warehouse_and_reports_warnings(
    spark, zones, store, tmp_path
):
    load.load_warehouse(
        store, stage_trips(df_from_records(spark, [make_trip(1, "2024-01-01")]), zones)
    )
    header = ",".join(PROCESSED_FIELDS)
    # Synthetic record: the vendor name is too long and the distance overflows its column type.
    line = (
        f"{'V' * 101},2025-07-01 10:00:00,2025-07-01 10:10:00,1.0,1e12,,,Cash,,,,,,,7.5"
    )
    (tmp_path / "a.csv").write_text(f"{header}\n{line}\n{line}\n{header}\n")
    (tmp_path / "b.csv").write_text(
        f"{line}\n{line.replace('10:10', '09:10')}\n{line}\n"
    )

    report = load.load_warehouse_from_csv(spark, [f"{tmp_path}/*.csv"], store.path)

    assert collect_tuples(store.read(model.FACT_DAILY), "date_key", "trips_count") == [
        (20250701, 3)
    ]
    assert report.row_counts["dim_date"] == report.row_counts["dim_vendor"] == 1
    assert report.warnings == [
        "fact_daily_zone_vendor.total_trip_distance: 1 values are missing",
        "fact_trip.trip_distance: 3 values are missing",
        "trip_distance: 3 values are missing",
        "vendor_name: 3 labels are too long",
    ]


def test_monthly_load_reports_amount_overflow_and_keeps_trip(spark, zones, store):
    raw_df = df_from_records(spark, [make_trip(1, fare_amount=1e9), make_trip(2)])
    report = increments.load_month(store, raw_df, zones, "2025-07")

    assert report.warnings == ["fact_trip.fare_amount: 1 values are missing"]
    assert report.row_counts["fact_trip"] == 2


def test_daily_fact_load_reports_sum_overflow_and_keeps_row(spark, zones, store):
    raw_df = df_from_records(
        spark, [make_trip(n, seconds=7200, trip_distance=9e6) for n in range(11_200)]
    )
    report = load.load_daily_fact(store, stage_trips(raw_df, zones))

    assert report.warnings == [
        "fact_daily_zone_vendor.total_trip_distance: 1 values are missing"
    ]
    assert collect_tuples(store.read(model.FACT_DAILY), "trips_count") == [(11_200,)]


def test_key_violation_fails_load_and_preserves_existing_warehouse(spark, zones, store):
    load.load_warehouse(
        store, stage_trips(df_from_records(spark, [make_trip(1)]), zones)
    )

    with pytest.raises(quality.IntegrityError, match="fact_trip.primary_key: 1 rows"):
        load.load_warehouse(
            store,
            stage_trips(df_from_records(spark, [make_trip(2), make_trip(2)]), zones),
        )

    assert collect_tuples(store.read(model.FACT_TRIP), "trip_id") == [(1,)]
    tables = {table: store.read(table) for table in model.TABLES}
    tables[model.DIM_VENDOR] = tables[model.DIM_VENDOR].limit(0)
    tables[model.DIM_DATE] = tables[model.DIM_DATE].union(tables[model.DIM_DATE])
    with pytest.raises(quality.IntegrityError) as exc_info:
        quality.validate(tables)
    assert [error.partition(":")[0] for error in str(exc_info.value).split("; ")] == [
        "dim_date.primary_key",
        "fact_daily_zone_vendor.vendor",
        "fact_trip.vendor",
    ]


def test_locations_with_colliding_checksums_are_reported_and_not_merged(spark, store):
    names = ("oxueekz", "pyqptgs")
    assert len({zlib.crc32(f"B|{name}|S".encode()) for name in names}) == 1
    zones = df_from_tuples(
        spark, to_ddl(TAXI_ZONES), [(1, "B", names[0], "S"), (2, "B", names[1], "S")]
    )

    report = load.load_daily_fact(
        store,
        stage_trips(
            df_from_records(spark, [make_trip(1), make_trip(2, pulocationid=2)]), zones
        ),
    )

    assert report.warnings == ["dim_location.location_id: 1 values are repeated"]
    assert report.row_counts["fact_daily_zone_vendor"] == 2
    assert (
        dimensions.find_location_id_collisions(store.read(model.DIM_LOCATION)).count()
        == 2
    )


def test_distributed_and_single_task_surrogate_keys_match(awkward, store, monkeypatch):
    def load_dimensions() -> dict:
        with store.update(start_empty=True) as transaction:
            for trips_df in (
                awkward.staged().filter("pu_borough = 'Tarnwick'"),
                awkward.staged(),
            ):
                tables = dimensions.write_dimensions(
                    transaction, trips_df, model.DAILY_DIMENSIONS[1:]
                )
        return tables

    single_task_tables = load_dimensions()
    monkeypatch.setattr(dimensions, "_MEMBERS_PER_TASK", 0)
    for table, dimension_df in load_dimensions().items():
        assert_same_rows(dimension_df, single_task_tables[table])


def test_month_loads_exactly_once_and_late_trips_update_peak_concurrency(
    spark, zones, store
):
    raw_df = df_from_records(
        spark,
        [
            make_trip(1, "2025-05-02 09:00", file_month="2025-06"),
            make_trip(2, "2025-06-30 09:00", file_month="2025-06"),
            make_trip(3, "2025-06-30 11:00", file_month="2025-06"),
            make_trip(4, "2025-06-30 09:05", file_month="2025-07"),
            make_trip(
                5, "2025-07-01 09:00", file_month="2025-07", vendorid=1, pulocationid=5
            ),
        ],
    )
    increments.load_month(store, raw_df, zones, "2025-06")
    june_snapshot = store.snapshot()
    with stopping_at(increments, "validate"):
        increments.load_month(store, raw_df, zones, "2025-07")
    assert increments.loaded_months(store.snapshot()) == ["2025-06"]

    assert increments.load_month(store, raw_df, zones, "2025-07")
    assert increments.load_month(store, raw_df, zones, "2025-07") is None

    july_snapshot = store.snapshot()
    assert sorted(collect_tuples(july_snapshot.read(model.FACT_TRIP), "trip_id")) == [
        (1,),
        (2,),
        (3,),
        (4,),
        (5,),
    ]
    daily_df = increments.daily_fact_with_sources(july_snapshot).orderBy("date_key")
    assert collect_tuples(
        daily_df, "trips_count", "max_simultaneous_trips", "file_months"
    ) == [
        (1, 1, 1),
        (3, 2, 2),
        (1, 1, 1),
    ]
    for dimension in (model.DIM_VENDOR, model.DIM_LOCATION, model.DIM_DATE):
        assert set(collect_tuples(june_snapshot.read(dimension))) < set(
            collect_tuples(july_snapshot.read(dimension))
        )
    may_files = [
        snapshot.read(model.FACT_DAILY, {202505}).inputFiles()
        for snapshot in (june_snapshot, july_snapshot)
    ]
    assert may_files[0] == may_files[1]


def test_monthly_load_is_rejected_after_full_load(spark, zones, store):
    raw_df = df_from_records(spark, [make_trip(1)])
    load.load_trip_fact(store, stage_trips(raw_df, zones))
    with pytest.raises(quality.LoadRejectedError, match="loaded in full"):
        increments.load_month(store, raw_df, zones, "2025-07")


def test_empty_month_is_not_recorded_as_loaded(spark, zones, store):
    with pytest.raises(
        quality.LoadRejectedError, match="No trip has the file_month 2025-7"
    ):
        increments.load_month(
            store, df_from_records(spark, [make_trip(1)]), zones, "2025-7"
        )
    assert store.version == 0


def test_location_upsert_preserves_keys_and_never_clears_flags(spark, zones, store):
    raw_df = df_from_records(
        spark,
        [
            make_trip(1, file_month="a", pulocationid=2, cbd_congestion_fee=0.004),
            make_trip(2, file_month="b", pulocationid=6, airport_fee=1.75),
        ],
    )
    columns = ("location_key", "borough", "is_airport", "is_cbd", "last_file_month")

    first_df = increments.upsert_locations(store, raw_df, zones, "a")
    second_df = increments.upsert_locations(store, raw_df, zones, "b")

    assert collect_tuples(first_df, *columns) == [(1, "Corvane", False, True, "a")]
    assert collect_tuples(second_df, *columns) == [
        (1, "Corvane", True, True, "b"),
        (2, "Brinmoor", True, False, "b"),
    ]
    assert_same_rows(increments.upsert_locations(store, raw_df, zones, "a"), second_df)


def test_net_amount_of_unequal_huge_values_counts_as_missing(spark, tmp_path):
    timestamps = dict(
        zip(PROCESSED_FIELDS[1:], ["2025-07-10 12:00:00", "2025-07-10 12:10:00"])
    )
    base_record = {"total_amount": f"2e{10**18}", **timestamps}
    records = [
        {"record_id": n, "tip_amount": f"2e{n * 10**18}", **base_record} for n in (1, 2)
    ]
    write_parquet(tmp_path / "processed_trips.parquet", records, PROCESSED_TRIPS)

    counts = collect_tuples(check_fact_values(spark, str(tmp_path)))

    assert ("fact_trip", "net_amount_excl_tips", 2, 1) in counts
