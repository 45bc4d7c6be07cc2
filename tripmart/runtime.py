"""Spark session setup, the shared work directory, and materialization of intermediate results."""

from __future__ import annotations

import tempfile
import uuid
import warnings
from collections.abc import Callable, Hashable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar
from urllib.parse import urlparse

from py4j.java_gateway import JavaObject
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Name = TypeVar("Name", bound=Hashable)
Result = TypeVar("Result")

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    # Spark rebuilds the plan description after every stage, even without the UI, and the verbose
    # format is slow.
    "spark.sql.ui.explainMode": "simple",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM does not JIT-compile larger methods, so skip whole-stage codegen above this size.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # A load generates more classes than the default cache holds, and every month reuses them.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_temporary_folders: ContextVar[list[str] | None] = ContextVar(
    "temporary_folders", default=None
)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the value set by ``spark-submit``."""
    builder = SparkSession.builder.appName("tripmart")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()
    if not spark.sparkContext.getConf().contains(_LISTING_TASKS):
        # By default, Spark launches one task per daily partition just to list its files.
        spark.conf.set(_LISTING_TASKS, max(spark.sparkContext.defaultParallelism, 8))
    return spark


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str | int) -> Iterator[None]:
    """Temporarily override a Spark SQL setting, restoring it on exit."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


def hadoop_path(spark: SparkSession, path: str) -> JavaObject:
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)


def file_system(spark: SparkSession, path: str) -> JavaObject:
    """Return the Hadoop FileSystem for a path, for file operations that Spark does not expose."""
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    return hadoop_path(spark, path).getFileSystem(hadoop_conf)


def shared_folder(spark: SparkSession) -> str:
    """Return the directory that all executors can access and that survives executor loss.

    Local sessions fall back to a temporary directory. On a cluster the directory must be
    configured, and a warning is issued if it is on the local file system.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    is_cluster = sc.master != "local" and not sc.master.startswith("local[")
    if not shared_dir:
        if is_cluster:
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder the whole cluster shares"
            )
        shared_dir = tempfile.mkdtemp(prefix="tripmart-")
    elif is_cluster and _scheme(spark, shared_dir) == "file":
        warnings.warn(
            f"{shared_dir} is shared only if every machine mounts it", stacklevel=1
        )
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def _scheme(spark: SparkSession, path: str) -> str:
    return urlparse(path).scheme or file_system(spark, path).getUri().getScheme()


def work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_folder(spark).rstrip('/')}/tripmart/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and truncate its lineage, preserving partitions and row order."""
    shared_folder(df.sparkSession)
    checkpointed_df = df.checkpoint()
    _register_temporary_folder(
        checkpointed_df._jdf.queryExecution().analyzed().rdd().getCheckpointFile().get()
    )
    return checkpointed_df


def materialize(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Write ``df`` to Parquet in the shared directory and read it back.

    Unlike a checkpoint, the files give the optimizer accurate size statistics. Downstream joins
    broadcast the result if it is below Spark's broadcast threshold and shuffle it otherwise.
    """
    return materialize_job(df.sparkSession, lambda: df, compression)


def materialize_job(
    spark: SparkSession, job: Callable[[], DataFrame], compression: str | None = None
) -> DataFrame:
    """Materialize the DataFrame returned by ``job`` and clean up its intermediate results."""
    path = work_folder(spark, "rows")
    with temporary_results(spark):
        df = job()
        df.write.parquet(path, mode="errorifexists", compression=compression)
    _register_temporary_folder(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_bucketed(
    df: DataFrame, key: str, num_buckets: int, compression: str | None = None
) -> DataFrame:
    """Materialize ``df`` bucketed by ``key`` so joins and aggregations on it avoid a shuffle."""
    spark = df.sparkSession
    table_name = f"tripmart_{uuid.uuid4().hex}"
    path = work_folder(spark, "buckets")
    num_buckets = min(
        num_buckets, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    )
    qualified_path = (
        file_system(spark, path).makeQualified(hadoop_path(spark, path)).toString()
    )
    writer = df.repartition(num_buckets, key).write.bucketBy(num_buckets, key)
    writer.saveAsTable(
        table_name, "parquet", path=qualified_path, compression=compression or "snappy"
    )
    _register_temporary_folder(path)
    bucketed_df = spark.table(table_name)
    # Spark only reads bucketing metadata from the catalog. The table is safe to drop now because
    # the plan retains that metadata and the files are not deleted.
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed_df


def _register_temporary_folder(path: str) -> None:
    if (temp_paths := _temporary_folders.get()) is not None:
        temp_paths.append(path)


@contextmanager
def temporary_results(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the files that ``materialize`` and ``checkpoint`` wrote inside the block."""
    temp_paths: list[str] = []
    token = _temporary_folders.set(temp_paths)
    try:
        yield
    finally:
        _temporary_folders.reset(token)
        for path in temp_paths:
            file_system(spark, path).delete(hadoop_path(spark, path), True)


def run_concurrently(
    spark: SparkSession, jobs: Mapping[Name, Callable[[], Result]]
) -> dict[Name, Result]:
    """Run independent Spark jobs concurrently so that small jobs don't leave the cluster idle.

    Waits for all jobs to finish before raising any failure.
    """
    with ThreadPoolExecutor(max_workers=max(len(jobs), 1)) as pool:
        futures = {
            name: pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for name, job in jobs.items()
        }
    return {name: future.result() for name, future in futures.items()}
