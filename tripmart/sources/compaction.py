"""File compaction for stored tables, to limit the small files left by repeated writes."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, pmod, xxhash64

from tripmart.functions.sql import aggregate, with_sql_columns
from tripmart.operators.skew import join_lookup
from tripmart.runtime import materialize, temporary_results
from tripmart.sources.folder import Folder
from tripmart.sources.store import ROWS_PER_FILE, Draft, Table, TableStore

FOLDERS_PER_TIER = 6
# Folders up to SMALL_BYTES share the lowest tier. Those of SETTLED_BYTES or more are not merged.
SMALL_BYTES = 2**20
SETTLED_BYTES = 2**30


def compact_small_folders(
    draft: Draft, get_size: Callable[[str], int] | None = None
) -> None:
    """Run size-tiered compaction on existing folders in the partitions that a draft writes to.

    Each size tier is ``FOLDERS_PER_TIER`` times the previous one and is merged once it has that
    many folders. A partition therefore has only a few folders per tier, plus those that have
    reached ``SETTLED_BYTES``, and each row is rewritten about once per tier regardless of how many
    batches follow. Files remaining in a folder after an upsert still count as one folder;
    otherwise every upsert would trigger another merge.

    Folders are immutable, so callers may pass a ``get_size`` that caches the store's folder sizes.
    """
    get_size = get_size or Folder(draft.spark, draft.path).size
    for table, new_parts in list(draft.written.items()):
        existing_folders = {
            partition: defaultdict(list) for partition in new_parts.values()
        }
        for part, partition in draft.parts(table).items():
            if partition in existing_folders and part not in new_parts:
                folder = part.rpartition("/")[0] if part.endswith(".parquet") else part
                existing_folders[partition][folder].append(part)

        tiers = defaultdict(list)
        for partition, folders in existing_folders.items():
            for folder in folders if len(folders) >= FOLDERS_PER_TIER else []:
                if (size := get_size(f"{table.name}/{folder}")) < SETTLED_BYTES:
                    tier = math.ceil(
                        math.log(max(size / SMALL_BYTES, 1), FOLDERS_PER_TIER)
                    )
                    tiers[partition, tier].append(folders[folder])
        full_tiers = (tier for tier in tiers.values() if len(tier) >= FOLDERS_PER_TIER)
        if parts_to_compact := {
            part for tier in full_tiers for parts in tier for part in parts
        }:
            draft.rewrite(
                table, parts_to_compact, partial(_repartition_for_compaction, table)
            )


def compact(
    store: TableStore, table: Table, rows_per_file: int = ROWS_PER_FILE
) -> set[int | None]:
    """Rewrite and return partitions with an oversized file or over twice the required file count.

    Each partition is hashed into one bucket per required file, so large partitions are written by
    many tasks. Each bucket leaves at most one partially filled file, so a second run is a no-op.
    """
    if rows_per_file < 1:
        raise ValueError("A file holds at least one row")
    partitioning = table.partitioning
    table_df = store.snapshot().read_with_partition(table)
    with_file_df = with_sql_columns(
        table_df,
        _partition=partitioning.column if partitioning else "0",
        file="input_file_name()",
    )
    partition_stats_df = aggregate(
        with_file_df.groupBy("_partition", "file").count().groupBy("_partition"),
        _lots=f"(sum(count) + {rows_per_file - 1}) DIV {rows_per_file}",
        files="count(*)",
        largest="max(count)",
    )
    with temporary_results(store.spark):
        to_compact_df = partition_stats_df.filter(
            f"files > 2 * _lots OR largest > {rows_per_file}"
        )
        bucket_counts_df = materialize(to_compact_df.select("_partition", "_lots"))
        target_partitions = {
            partition if partitioning else None
            for partition, _ in bucket_counts_df.collect()
        }

        def repartition_by_bucket(rows: DataFrame) -> DataFrame:
            with_partition_df = with_sql_columns(
                rows,
                _partition=f"INT({partitioning.expression if partitioning else 0})",
            )
            bucket = pmod(xxhash64(*(table.key or rows.columns)), col("_lots"))
            repartitioned_df = join_lookup(
                with_partition_df, bucket_counts_df, ["_partition"]
            ).repartition("_partition", bucket)
            return repartitioned_df.sortWithinPartitions(
                "_partition", *table.sorted_by
            ).select(rows.columns)

        if target_partitions:
            with store.update() as draft:
                parts = {
                    part
                    for part, value in draft.parts(table).items()
                    if value in target_partitions
                }
                draft.rewrite(
                    replace(table, sorted_by=()),
                    parts,
                    repartition_by_bucket,
                    rows_per_file,
                )
    return target_partitions


def _repartition_for_compaction(table: Table, rows: DataFrame) -> DataFrame:
    """Rebalance an unsorted table by partition to avoid writing one file per input task.

    Sorted tables are already repartitioned on every write.
    """
    if table.sorted_by:
        return rows
    with_partition_df = with_sql_columns(
        rows, _partition=table.partitioning.expression if table.partitioning else "0"
    )
    return with_partition_df.hint("rebalance", "_partition").drop("_partition")
