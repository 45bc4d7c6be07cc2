"""Test that compaction reduces file counts and preserves rows across reruns and interruptions."""

from __future__ import annotations

import math
from collections import Counter
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import (
    NOON,
    to_multiset,
    expected_rows,
    df_from_records,
    make_trip,
    collect_tuples,
)
from tripmart.plans import maintenance
from tripmart.schemas import TAXI_ZONES
from tripmart.sources import compaction
from tripmart.sources.compaction import FOLDERS_PER_TIER, compact_small_folders
from tripmart.sources.folder import Folder
from tripmart.sources.store import Partitioning, Table, TableStore
from tripmart.warehouse.daily_loads import (
    RECEIVED_TRIPS,
    compact_trips,
    summarize_pickup_days,
    load_received_trips,
)

LOG_TABLE = Table("log")
TRIPS = [
    make_trip(
        n,
        NOON + timedelta(days=n % 7 // 5),
        received_at=NOON + timedelta(days=2 + n % 9),
    )
    for n in range(140)
]


def list_parquet_files(store: TableStore) -> set[Path]:
    return set(Path(store.path).rglob("*.parquet"))


@pytest.fixture
def load(spark):
    zones_df = df_from_records(spark, [], TAXI_ZONES)
    return lambda store, records: load_received_trips(
        store, df_from_records(spark, records), zones_df
    )


def test_part_count_stays_bounded_over_200_batches(spark, store, monkeypatch):
    def count_rows(folder: Folder, name: str) -> int:
        return sum(
            pq.read_metadata(f).num_rows
            for f in Path(folder.path, name).glob("*.parquet")
        )

    # Use row counts as byte sizes so that a few hundred rows span multiple size tiers.
    monkeypatch.setattr(Folder, "size", count_rows)
    monkeypatch.setattr(compaction, "SMALL_BYTES", 1)
    max_parts = 0
    for batch in range(200):
        with store.update() as txn:
            txn.append(LOG_TABLE, spark.range(batch, batch + 1, numPartitions=1))
            compact_small_folders(txn)
            max_parts = max(max_parts, len(txn.parts(LOG_TABLE)))

    assert (
        sorted(collect_tuples(store.read(LOG_TABLE))) == list(zip(range(200)))
        and store.version == 200
    )
    assert max_parts <= 3 * FOLDERS_PER_TIER
    assert (
        max(file.stat().st_size for file in Path(store.path).glob("version-*")) < 1500
    )
    assert (
        sum(pq.read_metadata(file).num_rows for file in list_parquet_files(store))
        <= 3 * 200
    )


def test_compaction_skips_large_parts_and_untouched_partitions(
    spark, store, monkeypatch
):
    table = Table("by_parity", partitioning=Partitioning("parity", "id % 2"))
    for n in range(4):
        with store.update() as txn:
            txn.append(table, spark.range(n, n + 1))
    monkeypatch.setattr(compaction, "FOLDERS_PER_TIER", 2)

    for size_threshold, expected in ((1, {0: 3, 1: 2}), (2**30, {0: 2, 1: 2})):
        monkeypatch.setattr(compaction, "SETTLED_BYTES", size_threshold)
        with store.update() as txn:
            txn.append(table, spark.range(1))
            compact_small_folders(txn)
        assert Counter(store.snapshot().parts(table).values()) == expected


def test_upsert_does_not_rewrite_unaffected_files_in_large_folder(spark, store):
    table = Table("keyed", ("id",))
    store.save(table, spark.range(20, numPartitions=20))
    initial_files = set(store.read(table).inputFiles())

    for updated_id in (3, 4):
        with store.update() as txn:
            txn.upsert(table, spark.range(updated_id, updated_id + 1))
            compact_small_folders(txn)

    assert len(initial_files & set(store.read(table).inputFiles())) == 18


def test_compaction_preserves_rows_and_later_loads_are_deduplicated(store, load):
    assert load(store, TRIPS[:120]) == 120
    assert all(
        len(pq.read_table(file)["received_on"].unique()) == 1
        for file in list_parquet_files(store)
    )
    initial_files = list_parquet_files(store)
    rows = to_multiset(store.read(RECEIVED_TRIPS))

    assert compact_trips(store, rows_per_file=30) == {20250710, 20250711}

    compacted_files = list_parquet_files(store)
    version = store.version
    assert (
        to_multiset(store.read(RECEIVED_TRIPS)) == rows
        and not initial_files & compacted_files
    )
    assert all(pq.read_metadata(file).num_rows <= 30 for file in compacted_files)
    for day in summarize_pickup_days(store).collect():
        assert math.ceil(day.trips / 30) <= day.files <= 2 * math.ceil(day.trips / 30)
    assert compact_trips(store, rows_per_file=30) == set()
    assert (list_parquet_files(store), store.version) == (compacted_files, version)
    assert load(store, [*TRIPS[100:], make_trip(140, received_at=None)]) == 21
    assert sorted(collect_tuples(store.read(RECEIVED_TRIPS), "trip_id")) == list(
        zip(range(141))
    )


def test_compaction_is_atomic_and_retains_unused_files_from_other_runs(
    store, load, monkeypatch
):
    def raise_interrupt(*_):
        raise KeyboardInterrupt

    load(store, TRIPS)
    initial_files = list_parquet_files(store)
    reopened_store = TableStore(store.spark, store.path)
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Folder, "create_text", raise_interrupt)
        compact_trips(store)
    assert store.read(RECEIVED_TRIPS).count() == len(TRIPS) and store.version == 1

    compact_trips(reopened_store)

    assert len(
        reopened_store.read(RECEIVED_TRIPS).inputFiles()
    ) == 2 and initial_files < list_parquet_files(store)
    assert set(map(Path, reopened_store.unused_folders())) == {
        file.parent for file in initial_files
    }


def test_compaction_query_reports_every_staged_day(spark, ordinary):
    trip_counts, revenue = Counter(), Counter()
    for row in expected_rows(ordinary.folder, "stage_trips"):
        day = int(f"{row['pickup_dt']:%Y%m%d}")
        trip_counts[day], revenue[day] = trip_counts[day] + 1, revenue[day] + (
            row["total_amount"] or 0
        )

    daily_stats = maintenance.compact_stored_trips(spark, ordinary.folder).collect()

    assert sorted(day[:3] for day in daily_stats) == sorted(
        zip(trip_counts, trip_counts.values(), revenue.values())
    )
    assert all(
        day.files_before >= day.loads >= 1 <= day.files_after <= 2
        for day in daily_stats
    )
    assert sum(day.files_before for day in daily_stats) > 3 * sum(
        day.files_after for day in daily_stats
    )
