"""Versioned Parquet tables with atomic multi-table commits.

Overwriting a Parquet folder in place leaves it corrupt if a job fails midway. Instead, every write
goes to a new folder, and a job commits by adding a small numbered manifest that lists the active
folders. Until then readers see the previous version::

    version-000001.json
    fact_trip/write=<id>/pickup_day=20250710/part-....parquet

A store supports one writer at a time. It never deletes a folder written by another run;
``unused_folders`` lists those that are safe to delete.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import IntegerType, StructType

from tripmart.operators.pruning import build_id_predicate
from tripmart.runtime import file_system, hadoop_path
from tripmart.sources.folder import Folder

# Limits write amplification: updating one row rewrites at most this many rows.
ROWS_PER_FILE = 2**20

# Maps a table-relative folder or file path to its partition value (None if unpartitioned).
Parts = dict[str, int | None]


class MissingTableError(LookupError):
    """The requested table does not exist in the store."""


@dataclass(frozen=True)
class Partitioning:
    """A partition column and the SQL expression for its value, a low-cardinality integer.

    In a sorted table, ``stretch`` is a clustering expression: rows of a partition with the same
    value share files. It may vary between writes and is excluded from table equality.
    """

    column: str
    expression: str
    stretch: str = field(default="0", compare=False)

    def values_in(self, rows: DataFrame) -> set[int]:
        return {row[0] for row in rows.selectExpr(self.expression).distinct().collect()}


@dataclass(frozen=True)
class Table:
    """A table definition. Upserts require a non-null key that determines the partition.

    A partitioned table may be ``sorted_by`` some columns. This adds a shuffle on write, but
    produces few files and lets filters on those columns skip most of the data.
    """

    name: str
    key: tuple[str, ...] = ()
    partitioning: Partitioning | None = None
    sorted_by: tuple[str, ...] = ()


class Snapshot:
    """One version of a store's tables, with the properties saved alongside them."""

    def __init__(
        self, spark: SparkSession, path: str, contents: dict[str, Any]
    ) -> None:
        self.spark = spark
        self.path = path
        self.properties: dict[str, Any] = contents.get("properties", {})
        self._tables: dict[str, dict[str, Any]] = contents.get("tables", {})

    def __contains__(self, table: Table) -> bool:
        return table.name in self._tables

    @property
    def folders(self) -> set[str]:
        """Store-relative paths of the folders and individual files this version references."""
        return {
            f"{name}/{part}"
            for name, table in self._tables.items()
            for part in table["parts"]
        }

    def parts(self, table: Table) -> Parts:
        return self._tables[table.name]["parts"] if table in self else {}

    def partitions(self, table: Table) -> set[int | None]:
        return set(self.parts(table).values())

    def read(
        self, table: Table, partitions: Collection[int | None] | None = None
    ) -> DataFrame:
        """Read a table, optionally pruned to ``partitions``; pruned folders are never listed."""
        parts = self.parts(table)
        return self._rows(
            table, [p for p in parts if partitions is None or parts[p] in partitions]
        )

    def read_with_partition(self, table: Table) -> DataFrame:
        """Read a table including its partition column, so that callers can filter on it."""
        return self._scan(table, self.parts(table))

    def get(self, table: Table) -> DataFrame | None:
        return self.read(table) if table in self else None

    def matching(
        self, table: Table, rows: DataFrame, on: Sequence[str] = ()
    ) -> DataFrame:
        """Return the stored rows that match ``rows`` on the table key, or on the ``on`` columns.

        Scans only the join keys, in the partitions that ``rows`` belong to, then reads full rows
        from the files with a match. ``rows`` should be cheap to re-evaluate.
        """
        keys = rows.select(*(on or table.key))
        parts = self.parts(table)
        targets = table.partitioning.values_in(rows) if table.partitioning else {None}
        files = self._files_with(
            table, [part for part in parts if parts[part] in targets], keys
        )
        return self._rows(table, files).join(keys.distinct(), keys.columns, "left_semi")

    def _files_with(
        self, table: Table, parts: Collection[str], keys: DataFrame
    ) -> set[str]:
        """Return the files in ``parts`` that contain any of ``keys``."""
        if not parts:
            return set()
        file_sql = f"substring_index(_metadata.file_path, '/', {-3 if table.partitioning else -2})"
        stored = self._scan(table, parts).selectExpr(
            *keys.columns, f"{file_sql} AS _file"
        )
        first_key, dtype = keys.dtypes[0]
        if first_key in table.key and dtype == "bigint":
            stored = stored.filter(build_id_predicate(keys, first_key))
        matches = (
            stored.join(keys.distinct(), keys.columns, "left_semi")
            .select("_file")
            .distinct()
        )
        return {file for (file,) in matches.collect()}

    def _rows(self, table: Table, parts: Collection[str]) -> DataFrame:
        rows = self._scan(table, parts)
        return rows.drop(table.partitioning.column) if table.partitioning else rows

    def _scan(self, table: Table, parts: Collection[str]) -> DataFrame:
        if table not in self:
            raise MissingTableError(f"{self.path} holds no table {table.name}")
        schema = StructType.fromJson(self._tables[table.name]["schema"])
        table_path = f"{self.path}/{table.name}"
        reader = self.spark.read
        if table.partitioning:
            schema.add(table.partitioning.column, IntegerType())
            reader = reader.option("basePath", table_path)
        if not parts:
            nulls = (
                lit(None).cast(column.dataType).alias(column.name) for column in schema
            )
            return self.spark.range(0).select(*nulls)
        return (
            reader.schema(schema)
            .parquet(*(f"{table_path}/{p}" for p in parts))
            .drop("write")
        )


class Draft(Snapshot):
    """The next, uncommitted version. Reads see the writes made so far.

    Each write returns its rows read back from the new files, so reusing them avoids
    recomputation. Different tables may be written from different threads.
    """

    def __init__(
        self, spark: SparkSession, path: str, contents: dict[str, Any]
    ) -> None:
        super().__init__(spark, path, contents)
        self.written: dict[Table, Parts] = {}

    def write(self, table: Table, rows: DataFrame) -> DataFrame:
        """Overwrite a table."""
        return self.replace_partitions(table, self.partitions(table), rows)

    def append(self, table: Table, rows: DataFrame) -> DataFrame:
        return self.replace_partitions(table, (), rows)

    def replace_partitions(
        self, table: Table, partitions: Collection[int | None], rows: DataFrame
    ) -> DataFrame:
        """Drop ``partitions`` from a table and append ``rows``."""
        retained = {
            p: value
            for p, value in self.parts(table).items()
            if value not in partitions
        }
        return self._rows(table, self._put(table, retained, rows))

    def upsert(
        self, table: Table, rows: DataFrame, deleted: DataFrame | None = None
    ) -> DataFrame:
        """Upsert ``rows`` by key and delete the keys in ``deleted``.

        Only the files that contain one of those keys are rewritten.
        """
        old_parts = self.parts(table)
        new_parts = self._put(table, old_parts, rows)
        written = self._rows(table, new_parts)
        affected, keys = set(new_parts.values()), written.select(*table.key)
        if deleted is not None:
            affected |= (
                table.partitioning.values_in(deleted) if table.partitioning else {None}
            )
            keys = keys.unionByName(deleted.select(*table.key))
        if stale_files := self._files_with(
            table, [p for p in old_parts if old_parts[p] in affected], keys
        ):
            unchanged = self._rows(table, stale_files).join(
                keys, list(table.key), "left_anti"
            )
            self._put(
                table,
                self._without(table, stale_files),
                unchanged.select(*rows.columns),
            )
        return written

    def rewrite(
        self,
        table: Table,
        parts: Collection[str],
        repartition: Callable[[DataFrame], DataFrame],
        rows_per_file: int | None = None,
    ) -> None:
        """Rewrite ``parts``, using ``repartition`` to distribute their rows across tasks."""
        retained = {
            part: value
            for part, value in self.parts(table).items()
            if part not in parts
        }
        self._put(table, retained, repartition(self._rows(table, parts)), rows_per_file)

    def to_json(self) -> str:
        return json.dumps({"properties": self.properties, "tables": self._tables})

    def _without(self, table: Table, files: set[str]) -> Parts:
        """Return a table's parts without ``files``, expanding their folders into file entries."""
        parts, base = dict(self.parts(table)), Folder(
            self.spark, f"{self.path}/{table.name}"
        )
        for folder in {_parent(file) for file in files} & parts.keys():
            parts |= dict.fromkeys(_list_data_files(base, folder), parts.pop(folder))
        return {part: value for part, value in parts.items() if part not in files}

    def _put(
        self,
        table: Table,
        kept: Parts,
        rows: DataFrame,
        rows_per_file: int | None = None,
    ) -> Parts:
        """Write ``rows`` to a new folder and set the table's parts to that folder plus ``kept``."""
        if kept and dict(self._rows(table, ()).dtypes) != dict(rows.dtypes):
            raise ValueError(
                f"New rows of {table.name} must have the columns of the stored ones"
            )
        folder = f"write={uuid.uuid4().hex}"
        table_path = f"{self.path}/{table.name}"
        write_options = {"maxRecordsPerFile": rows_per_file or ROWS_PER_FILE}
        if table.partitioning:
            column = table.partitioning.column
            writer = _partition_and_sort(table, rows).write.options(**write_options)
            writer.partitionBy(column).parquet(f"{table_path}/{folder}")
            new_parts: Parts = {
                f"{folder}/{name}": int(name.removeprefix(f"{column}="))
                for name in Folder(self.spark, table_path).names(folder)
                if name.startswith(f"{column}=")
            }
        else:
            rows.write.options(**write_options).parquet(f"{table_path}/{folder}")
            new_parts = {folder: None}
        self._tables[table.name] = {
            "schema": rows.schema.jsonValue(),
            "parts": kept | new_parts,
        }
        self.written[table] = self.written.get(table, {}) | new_parts
        return new_parts


class TableStore:
    """A folder of tables with numbered versions."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self._folder = Folder(spark, path)
        self.path = self._folder.path
        self._own_folders: set[str] = set()

    @property
    def version(self) -> int:
        """The latest committed version number; 0 for a new store."""

        def is_missing(version: int) -> bool:
            return not self._folder.holds(_version_file(version))

        # Versions are contiguous, so exponential search avoids listing years of manifests.
        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(range(1, upper_bound), True, key=is_missing)

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return a snapshot of ``version``, by default the latest committed one."""
        target_version = self.version if version is None else version
        return Snapshot(self.spark, self.path, self._contents(target_version))

    def read(self, table: Table) -> DataFrame:
        return self.snapshot().read(table)

    def save(self, table: Table, rows: DataFrame) -> DataFrame:
        """Overwrite one table, commit, and return the stored rows."""
        with self.update() as draft:
            return draft.write(table, rows)

    @contextmanager
    def update(self, *, start_empty: bool = False) -> Iterator[Draft]:
        """Yield a draft of the next version, committed only if the block exits without an error."""
        base_version = self.version
        draft = Draft(
            self.spark, self.path, {} if start_empty else self._contents(base_version)
        )
        yield draft
        self._folder.create_text(_version_file(base_version + 1), draft.to_json())
        for table, parts in draft.written.items():
            self._own_folders.update(f"{table.name}/{part}" for part in parts)

    def remove_own_unused(self) -> None:
        """Delete the folders written by this instance that the latest version does not reference.

        Earlier versions that reference them become unreadable.
        """
        used = self.snapshot().folders
        fs = file_system(self.spark, self.path)
        for folder in self._own_folders - used - set(map(_parent, used)):
            fs.delete(hadoop_path(self.spark, f"{self.path}/{folder}"), True)
            self._own_folders.remove(folder)

    def unused_folders(self, keep_versions: int = 1) -> list[str]:
        """List the folders referenced only by versions older than the latest ``keep_versions``.

        For a partially referenced folder, the unused files are listed instead.
        """
        if keep_versions < 1:
            raise ValueError("The current version has to be kept")
        latest_version = self.version
        expired: set[str] = set()
        used: set[str] = set()
        for version in range(1, latest_version + 1):
            (expired if version <= latest_version - keep_versions else used).update(
                self.snapshot(version).folders
            )
        unused = expired - used
        for folder in unused & set(map(_parent, used)):
            unused = (
                (unused | set(_list_data_files(self._folder, folder))) - used - {folder}
            )
        outermost = sorted(part for part in unused if _parent(part) not in unused)
        return [f"{self.path}/{part}" for part in outermost if self._folder.holds(part)]

    def _contents(self, version: int) -> dict[str, Any]:
        return (
            json.loads(self._folder.read_text(_version_file(version)))
            if version
            else {}
        )


def _partition_and_sort(table: Table, rows: DataFrame) -> DataFrame:
    """Add the partition column and, for a sorted table, rebalance and sort within partitions."""
    spec = table.partitioning
    with_partition = rows.selectExpr("*", f"INT({spec.expression}) AS {spec.column}")
    if not table.sorted_by:
        return with_partition
    with_cluster_key = with_partition.selectExpr("*", f"{spec.stretch} AS _stretch")
    rebalanced = with_cluster_key.hint("rebalance", spec.column, "_stretch").drop(
        "_stretch"
    )
    return rebalanced.sortWithinPartitions(spec.column, *table.sorted_by)


def _list_data_files(base: Folder, folder: str) -> list[str]:
    return [
        f"{folder}/{name}" for name in base.names(folder) if name.endswith(".parquet")
    ]


def _parent(path: str) -> str:
    return path.rpartition("/")[0]


def _version_file(version: int) -> str:
    return f"version-{version:06d}.json"
