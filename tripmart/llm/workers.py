"""Utilities for running this package's Python code on executors in size-bounded text batches."""

from __future__ import annotations

import io
import math
import re
import zipfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path
from typing import Any, TypeVar
from weakref import WeakKeyDictionary, WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bool_or,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    xxhash64,
    zeroifnull,
)

from tripmart.llm.arrays import binary_array, bounded_slices, flatten_bytes
from tripmart.llm.text import null_to_empty
from tripmart.operators.skew import join_lookup
from tripmart.runtime import (
    file_system,
    hadoop_path,
    materialize,
    session_setting,
    work_folder,
)

SLICE_BYTES = 2 * 2**20
ANY_CHARACTER = re.compile(rb"[^\x80-\xBF]")
WHITE_SPACE = re.compile(rb"\s")

Built = TypeVar("Built")

_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_broadcast_cache: WeakKeyDictionary[Broadcast, dict[Callable, Any]] = (
    WeakKeyDictionary()
)


def ship_library(spark: SparkSession) -> None:
    """Zip and distribute this package so executors can import it without access to the checkout."""
    package_dir = Path(__file__).resolve().parents[1]
    if spark.sparkContext in _shipped_contexts or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    path = f"{work_folder(spark, 'library')}.zip"
    stream = file_system(spark, path).create(hadoop_path(spark, path), False)
    try:
        stream.write(buffer.getvalue())
    finally:
        stream.close()
    spark.sparkContext.addPyFile(path)
    _shipped_contexts.add(spark.sparkContext)


def get_or_build(broadcast: Broadcast, build: Callable[[Any], Built]) -> Built:
    """Return ``build(broadcast.value)``, cached per worker for the lifetime of the broadcast."""
    cache = _broadcast_cache.setdefault(broadcast, {})
    if build not in cache:
        cache[build] = build(broadcast.value)
    return cache[build]


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Temporarily shrink Parquet and Arrow batches to process wide rows a few MB at a time."""
    with (
        session_setting(spark, "spark.sql.parquet.columnarReaderBatchSize", 128),
        session_setting(
            spark, "spark.sql.execution.arrow.maxBytesPerBatch", 4 * SLICE_BYTES
        ),
    ):
        yield


def text_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield row slices of at most ``SLICE_BYTES``; an oversized text gets its own slice.

    Unused Arrow memory is released back to the executor after each slice.
    """
    return _slices(pc.binary_length(texts).fill_null(0).to_numpy(), SLICE_BYTES)


def batch_slices(
    batch: pa.RecordBatch, limit: int | None = None
) -> Iterator[pa.RecordBatch]:
    """Split a batch like ``text_slices``, sizing each row by its string and binary values."""
    sizes = np.zeros(len(batch), np.int64)
    for column in batch.columns:
        if column.type in (
            pa.string(),
            pa.binary(),
            pa.large_string(),
            pa.large_binary(),
        ):
            sizes += pc.binary_length(column).fill_null(0).to_numpy()
    return (batch[row_slice] for row_slice in _slices(sizes, limit or SLICE_BYTES))


def _slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    for row_slice in bounded_slices(sizes, limit):
        yield row_slice
        pa.default_memory_pool().release_unused()


def iter_text_chunks(
    texts: pa.Array,
    split_pattern: re.Pattern[bytes] = ANY_CHARACTER,
    limit: int | None = None,
) -> Iterator[pa.Array]:
    """Yield a slice from ``text_slices`` unchanged, or in chunks if it is one oversized text.

    Each chunk ends before the first ``split_pattern`` match past the size limit. Chunks are
    zero-copy views with the same row count as the slice, so results can be accumulated per row.
    """
    limit = limit or SLICE_BYTES
    if len(texts) != 1 or len(data := flatten_bytes(texts)[0]) <= limit:
        yield texts
        return
    start = 0
    while start < len(data):
        boundary = split_pattern.search(data.data, start + limit)
        end = boundary.start() if boundary else len(data)
        yield binary_array(data[start:end], np.array([0, end - start])).view(
            pa.string()
        )
        start = end


def make_text_udf(
    spark: SparkSession, function: Callable[[pa.Array], pa.Array], result_type: str
) -> Callable[[Column | str], Column]:
    """Wrap ``function`` in an Arrow UDF that passes it a few MB of non-null texts per call."""
    ship_library(spark)

    def apply_in_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [function(texts[row_slice]) for row_slice in text_slices(texts)]
        )

    text_udf = arrow_udf(apply_in_slices, result_type)
    return lambda text: text_udf(null_to_empty(text))


def assign_shards(
    rows: DataFrame,
    max_bytes: int,
    max_rows: int,
    size: Column | None = None,
    part_copies: bool = False,
) -> tuple[DataFrame, int]:
    """Assign rows to task-sized shards in a ``lot`` column; return the rows and the shard count.

    The shard count keeps the mean row count and ``size`` per shard within the limits. ``size``
    defaults to the byte length of a row's string and binary values. Assignment hashes the whole
    row, so it is deterministic across task retries and spreads identical texts with different ids
    across shards. Duplicate rows that would overflow a shard are counted and salted individually.
    With ``part_copies``, all duplicate rows are salted, and a ``copy`` column holds each
    duplicate's zero-based index.
    """
    if size is None:
        payload_cols = [
            name for name, dtype in rows.dtypes if dtype in ("string", "binary")
        ]
        size = sum(
            (zeroifnull(octet_length(c)) for c in payload_cols), lit(0).cast("long")
        )
    capacity = greatest(least(floor(max_bytes / (size + 1)), lit(max_rows)), lit(1))
    hashed = rows.withColumn("digest", xxhash64(*rows.columns))
    digest_stats = hashed.groupBy("digest").agg(
        count("*").alias("copies"),
        F.sum(size).alias("bytes"),
        (count("*") > F.min(capacity)).alias("overflows"),
    )
    needs_salt = col("copies") > 1 if part_copies else col("overflows")
    num_rows, num_bytes, has_overflow, any_needs_salt = digest_stats.select(
        F.sum("copies"), F.sum("bytes"), bool_or("overflows"), bool_or(needs_salt)
    ).first()
    num_shards = max(
        math.ceil((num_bytes or 0) / max_bytes),
        math.ceil((num_rows or 0) / max_rows),
        1,
    )

    result = hashed.withColumn("copy", lit(0).cast("long"))
    if any_needs_salt:
        keys_to_salt = materialize(
            digest_stats.filter(needs_salt).select("digest", "copies")
        )
        joined = join_lookup(result, keys_to_salt, ["digest"], counts="copies")
        dup_counts = (
            joined.filter("copies IS NOT NULL").groupBy(*hashed.columns).count()
        )
        last, first = col("count") - 1, col("first")
        chunks = dup_counts.withColumn(
            "first", explode(sequence(lit(0), last, capacity))
        )
        salted = (
            (chunks.repartition("digest", "first") if has_overflow else chunks)
            .withColumn(
                "copy", explode(sequence(first, least(first + capacity - 1, last)))
            )
            .withColumn("digest", xxhash64("digest", "copy"))
        )
        result = (
            joined.filter("copies IS NULL")
            .select(result.columns)
            .union(salted[result.columns])
        )
    shard_id = pmod("digest", lit(num_shards)).alias("lot")
    return (
        result.select(*rows.columns, *(["copy"] if part_copies else []), shard_id),
        num_shards,
    )
