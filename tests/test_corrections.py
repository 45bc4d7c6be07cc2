"""Test that applying corrections is idempotent and independent of how they are batched."""

from __future__ import annotations

from functools import partial

import pytest

from tests.support import (
    assert_same_rows,
    make_correction,
    expected_rows,
    df_from_records,
    make_trip,
    collect_tuples,
)
from tripmart.period import Period
from tripmart.reporting.reports import reconcile_facts
from tripmart.schemas import TRIP_CORRECTIONS
from tripmart.sources import store as stores
from tripmart.warehouse import corrections, increments, load, model, quality
from tripmart.warehouse.staging import stage_trips
from tripmart.warehouse.star import Warehouse


def read_daily_fact_cells(store):
    warehouse = Warehouse(store.snapshot())
    return warehouse.labelled_cells(warehouse.read(model.FACT_DAILY))


def test_incremental_merge_matches_single_batch_merge(awkward, store):
    trips_df = awkward.raw()
    corrections_df = awkward.read("trip_corrections")
    trip_filter = "hash(trip_id) > 0"
    correction_filter = "hash(correction_id) > 0"
    expected = expected_rows(awkward.folder, "merge_trip_corrections")

    merge = partial(corrections.merge_trip_corrections, store)
    merge(trips_df.filter(trip_filter), corrections_df.filter(correction_filter))
    merge(trips_df.limit(0), corrections_df.filter(f"NOT {correction_filter}"))
    merge(trips_df.filter(f"NOT {trip_filter}"), corrections_df.limit(0))
    assert_same_rows(corrections.read_stored_trips(store), expected)

    merge(trips_df, corrections_df.filter(correction_filter))
    assert_same_rows(corrections.read_stored_trips(store), expected)
    assert_same_rows(
        store.read(corrections.UNKNOWN_CORRECTIONS),
        corrections_df.filter("change_kind = 'UPSERT'").distinct(),
    )


@pytest.mark.parametrize("job", ["refresh_daily_fact", "correct_warehouse"])
def test_trip_moved_twice_leaves_no_stale_daily_fact_rows(spark, awkward, store, job):
    raw_df = df_from_records(
        spark, [make_trip(1), make_trip(2), make_trip(3, "2025-05-01")]
    )
    zones_df = awkward.zones()
    correction_records = [
        make_correction(1, make_trip(1, "2025-08-05", vendorid=7)),
        make_correction(2, make_trip(3), kind="delete"),
        make_correction(3, make_trip(1, "2025-09-09", pulocationid=5), hour=1),
    ]

    def apply_corrections(count: int) -> list[tuple]:
        corrections_df = df_from_records(
            spark, correction_records[:count], TRIP_CORRECTIONS
        )
        if job == "correct_warehouse":
            changes_df = corrections.correct_warehouse(store, corrections_df, zones_df)
        else:
            changes_df = corrections.refresh_daily_fact(
                store, raw_df, corrections_df, zones_df
            )
        return sorted(
            collect_tuples(changes_df, "date_key", "cell_change", "trips_count")
        )

    load_fn = (
        load.load_warehouse if job == "correct_warehouse" else load.load_daily_fact
    )
    load_fn(store, stage_trips(raw_df, zones_df))

    assert apply_corrections(2) == [
        (20250501, "deleted", None),
        (20250710, "updated", 1),
        (20250805, "inserted", 1),
    ]
    assert apply_corrections(3) == [
        (20250805, "deleted", None),
        (20250909, "inserted", 1),
    ]
    assert apply_corrections(3) == []
    assert sorted(
        collect_tuples(
            read_daily_fact_cells(store), "date_key", "pu_borough", "trips_count"
        )
    ) == [
        (20250710, "Quellhaven", 1),
        (20250909, "Brinmoor", 1),
    ]


def test_latest_corrections_override_stale_corrections_and_later_loads(
    spark, awkward, store
):
    zones_df = awkward.zones()
    raw_df = df_from_records(
        spark,
        [make_trip(1, file_month="2025-06"), make_trip(2), make_trip(3), make_trip(4)],
    )
    early_arriving_batch = [
        make_correction(1, make_trip(2, "2025-08-05", total_amount=99.0), hour=2),
        make_correction(2, make_trip(3), hour=2, kind="delete"),
    ]
    stale_batch = [
        make_correction(3, make_trip(2, total_amount=1.0), hour=1),
        make_correction(4, make_trip(3), hour=1),
    ]

    increments.load_month(store, raw_df, zones_df, "2025-06")
    for batch in (early_arriving_batch, stale_batch):
        corrections.correct_warehouse(
            store, df_from_records(spark, batch, TRIP_CORRECTIONS), zones_df
        )
    increments.load_month(store, raw_df, zones_df, "2025-07")

    trips_df = store.read(model.FACT_TRIP)
    assert sorted(collect_tuples(trips_df, "trip_id", "total_amount")) == [
        (1, 10),
        (2, 99),
        (4, 10),
    ]
    daily_counts = collect_tuples(
        read_daily_fact_cells(store), "date_key", "trips_count"
    )
    assert sorted(daily_counts) == [(20250710, 2), (20250805, 1)]


def count_last_written_rows(store, table) -> int:
    previous_files = store.snapshot(store.version - 1).read(table).inputFiles()
    return store.spark.read.parquet(
        *set(store.read(table).inputFiles()) - set(previous_files)
    ).count()


def test_single_correction_rewrites_one_stored_trips_file(spark, store, monkeypatch):
    monkeypatch.setattr(stores, "ROWS_PER_FILE", 20)
    raw_df = df_from_records(spark, [make_trip(n) for n in range(200)])
    correction_df = df_from_records(
        spark, [make_correction(1, make_trip(77, total_amount=5.0))], TRIP_CORRECTIONS
    )

    corrections.merge_trip_corrections(store, raw_df, correction_df.limit(0))
    corrections.merge_trip_corrections(store, raw_df.limit(0), correction_df)

    assert count_last_written_rows(store, corrections.TRIPS) == 20
    merged_df = corrections.read_stored_trips(store)
    assert merged_df.count() == 200 and collect_tuples(
        merged_df.filter("total_amount = 5"), "trip_id"
    ) == [(77,)]


def test_single_correction_rewrites_one_fact_file_and_runs_quality_checks(
    spark, awkward, store, monkeypatch
):
    monkeypatch.setattr(stores, "ROWS_PER_FILE", 20)
    raw_df = df_from_records(
        spark, [make_trip(n, f"2025-07-0{n % 5 + 1}") for n in range(200)]
    )
    correction = make_correction(1, make_trip(77, "2025-07-09", tip_amount=1e12))
    load.load_warehouse(store, stage_trips(raw_df, awkward.zones()), keep_staging=False)

    corrections.correct_warehouse(
        store, df_from_records(spark, [correction], TRIP_CORRECTIONS), awkward.zones()
    )

    assert count_last_written_rows(store, model.FACT_TRIP) == 20
    warehouse = Warehouse(store.snapshot())
    july = Period.month(2025, 7)
    reconciliation_df = reconcile_facts(
        warehouse.trips(july), warehouse.daily_cells(july)
    )
    assert collect_tuples(
        reconciliation_df, "compared_cells", "cells_with_any_difference"
    ) == [(6, 0)]
    assert quality.get_last_report(store.snapshot()).warnings == [
        "fact_daily_zone_vendor.total_tip_amount: 1 values are missing",
        "fact_trip.net_amount_excl_tips: 1 values are missing",
        "fact_trip.tip_amount: 1 values are missing",
    ]
