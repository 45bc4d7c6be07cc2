"""Streaming file sources for landing folders, and an exactly-once sink for table stores."""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tripmart.runtime import temporary_results
from tripmart.schemas import ColumnTypes, to_ddl
from tripmart.sources.compaction import compact_small_folders
from tripmart.sources.folder import Folder
from tripmart.sources.store import Draft, TableStore

_SIZE_CACHE_CAPACITY = 2**18


def read_feed(
    spark: SparkSession,
    path: str,
    schema: ColumnTypes,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read the Parquet files landing at ``path`` as a stream with an explicit schema."""
    reader = spark.readStream.schema(to_ddl(schema))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # Spark requires a directory unless the path is a glob, so use a glob to support single files.
    parent, slash, name = path.rstrip("/").rpartition("/")
    return reader.parquet(f"{parent}{slash}{{{name}}}")


def start_store_sink(
    store: TableStore,
    name: str,
    stream: DataFrame,
    process_batch: Callable[[Draft, DataFrame], None],
    *,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that commits each micro-batch to the store as one version.

    The batch ID is committed with the tables, so a batch replayed after a restart is skipped if it
    was already committed. If ``every`` gives a trigger interval, such as ``"1 minute"``, the query
    keeps running; otherwise it stops after processing the available data.

    The same commit compacts small folders left by earlier batches in the partitions it writes to.
    """
    last_batch_key = f"{name}_last_batch"
    get_size = lru_cache(_SIZE_CACHE_CAPACITY)(Folder(store.spark, store.path).size)

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= store.snapshot().properties.get(last_batch_key, -1):
            return
        with temporary_results(store.spark), store.update() as draft:
            process_batch(draft, batch)
            compact_small_folders(draft, get_size)
            draft.properties[last_batch_key] = batch_id

    writer = stream.writeStream.foreachBatch(commit_batch)
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return writer.option(
        "checkpointLocation", f"{store.path}/checkpoints/{name}"
    ).start()
