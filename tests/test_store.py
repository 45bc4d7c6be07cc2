"""Tests for atomic, versioned updates to stored tables."""

from __future__ import annotations

from pathlib import Path
from urllib.parse import urlparse

import pytest

from tests.support import df_from_tuples, collect_tuples
from tripmart.sources import store as stores
from tripmart.sources.compaction import compact
from tripmart.sources.store import MissingTableError, Partitioning, Table

UNPARTITIONED_TABLE = Table("plain", ("id",))
PARTITIONED_TABLE = Table("by_tens", ("id",), Partitioning("tens", "id div 10"))


@pytest.fixture
def rows(spark):
    return lambda *pairs: df_from_tuples(spark, "id bigint, name string", pairs)


def test_failed_update_rolls_back(store, rows):
    store.save(UNPARTITIONED_TABLE, rows((1, "old")))
    with pytest.raises(KeyboardInterrupt), store.update() as transaction:
        transaction.write(UNPARTITIONED_TABLE, rows((1, "new")))
        transaction.write(PARTITIONED_TABLE, rows((2, "new")))
        transaction.properties["done"] = True
        raise KeyboardInterrupt

    assert collect_tuples(store.read(UNPARTITIONED_TABLE)) == [(1, "old")]
    assert store.snapshot().properties == {}
    with pytest.raises(MissingTableError, match="by_tens"):
        store.read(PARTITIONED_TABLE)


def test_snapshot_is_isolated_from_later_writes(store, rows):
    store.save(UNPARTITIONED_TABLE, rows((1, "old")))
    snapshot = store.snapshot()
    store.save(UNPARTITIONED_TABLE, rows((1, "new")))

    assert (
        collect_tuples(snapshot.read(UNPARTITIONED_TABLE))
        == collect_tuples(store.snapshot(1).read(UNPARTITIONED_TABLE))
        == [(1, "old")]
    )
    assert collect_tuples(store.read(UNPARTITIONED_TABLE)) == [(1, "new")]


def test_version_increments_on_each_commit(store):
    for expected in range(10):
        assert store.version == expected
        with store.update():
            pass


def test_write_conflict_fails_later_commit(store, rows):
    with pytest.raises(FileExistsError), store.update() as transaction:
        transaction.write(UNPARTITIONED_TABLE, rows((1, "slower")))
        store.save(UNPARTITIONED_TABLE, rows((1, "quicker")))
    assert collect_tuples(store.read(UNPARTITIONED_TABLE)) == [(1, "quicker")]


@pytest.mark.parametrize(
    "table", [UNPARTITIONED_TABLE, PARTITIONED_TABLE], ids=lambda table: table.name
)
def test_upsert_updates_inserts_and_deletes(store, rows, table):
    store.save(table, rows((1, "a"), (2, "b"), (15, "c"), (-25, "d")))
    with store.update() as transaction:
        transaction.upsert(
            table, rows((2, None), (31, "e")), deleted=rows((15, ""), (77, ""))
        )
    assert sorted(collect_tuples(store.read(table))) == [
        (-25, "d"),
        (1, "a"),
        (2, None),
        (31, "e"),
    ]


def test_upsert_rewrites_only_affected_partitions(store, rows):
    store.save(PARTITIONED_TABLE, rows((1, "a"), (15, "b")))
    with store.update() as transaction:
        transaction.upsert(PARTITIONED_TABLE, rows((1, "c")))

    before = store.snapshot(1)
    after = store.snapshot(2)
    assert (
        after.read(PARTITIONED_TABLE, {1}).inputFiles()
        == before.read(PARTITIONED_TABLE, {1}).inputFiles()
    )
    assert [folder.rpartition("/")[2] for folder in store.unused_folders()] == [
        "tens=0"
    ]
    assert store.unused_folders(keep_versions=2) == []


@pytest.mark.parametrize(
    "table", [UNPARTITIONED_TABLE, PARTITIONED_TABLE], ids=lambda table: table.name
)
def test_upsert_rewrites_only_files_with_matching_keys(store, rows, table, monkeypatch):
    def list_data_files() -> set[str]:
        return {urlparse(file).path for file in store.read(table).inputFiles()}

    monkeypatch.setattr(stores, "ROWS_PER_FILE", 2)
    store.save(table, rows(*((n, "old") for n in range(8))).coalesce(1))
    initial_files = list_data_files()
    for key in (0, 7, 9):
        with store.update() as transaction:
            transaction.upsert(table, rows((key, "new")))

    assert len(initial_files & list_data_files()) == 2
    assert set(store.unused_folders()) == initial_files - list_data_files()
    for file in store.unused_folders():
        Path(file).unlink()
    expected = {n: "old" for n in range(8)} | dict.fromkeys((0, 7, 9), "new")
    assert sorted(collect_tuples(store.read(table))) == sorted(expected.items())


@pytest.mark.parametrize(
    "table", [UNPARTITIONED_TABLE, PARTITIONED_TABLE], ids=lambda table: table.name
)
def test_empty_table_preserves_schema(store, rows, table):
    store.save(table, rows())
    assert store.read(table).dtypes == rows().dtypes and store.read(table).isEmpty()


def test_append_rejects_schema_mismatch(store, rows):
    store.save(UNPARTITIONED_TABLE, rows((1, "a")))
    with pytest.raises(ValueError, match="columns"), store.update() as transaction:
        transaction.append(UNPARTITIONED_TABLE, rows((2, "b")).drop("name"))


def test_compaction_preserves_rows_and_reduces_file_count(store, rows):
    for n in range(3):
        with store.update() as transaction:
            transaction.append(PARTITIONED_TABLE, rows((n, "a"), (10 + n, "b")))
    uncompacted = store.read(PARTITIONED_TABLE)
    compact(store, PARTITIONED_TABLE)

    assert sorted(collect_tuples(store.read(PARTITIONED_TABLE))) == sorted(
        collect_tuples(uncompacted)
    )
    assert (
        len(uncompacted.inputFiles()),
        len(store.read(PARTITIONED_TABLE).inputFiles()),
    ) == (6, 2)
