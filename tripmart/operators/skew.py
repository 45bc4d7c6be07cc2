"""Skew handling that spreads hot keys, such as the airport or the largest vendor, across tasks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

SALTS = 32
BROADCAST_BYTES = 16 * 2**20

# Maximum number of keys treated as hot. Adaptive query execution handles any remaining skew.
_MAX_HOT_KEYS = 100


def salt_sql(id_expr: str) -> str:
    """Return SQL for a deterministic salt that spreads rows evenly over ``SALTS`` buckets.

    Grouping by key and salt, then joining the results back on both, distributes even a key that
    holds a third of all rows without replicating rare keys. If a bucket is still too large,
    adaptive query execution splits that join further.
    """
    return f"(hash({id_expr}) & {SALTS - 1})"


def is_small(rows: DataFrame) -> bool:
    """Return whether a DataFrame's file-based size estimate is small enough to broadcast."""
    size_bytes = int(
        str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    return size_bytes <= BROADCAST_BYTES


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "left",
    counts: str | None = None,
) -> DataFrame:
    """Join skewed rows to a file-backed lookup table; ``how`` is left, inner or left_semi.

    A lookup with a small size estimate is broadcast to avoid a shuffle. Otherwise, one scan of the
    join keys finds the hot keys; only their rows are salted and their lookup entries replicated.
    Streams cannot be scanned in advance, so they are joined unsalted. If ``counts`` names a lookup
    column with each key's row count, its largest values identify the hot keys without that scan.
    """
    if is_small(lookup):
        return rows.join(broadcast(lookup), list(on), how)
    if rows.isStreaming:
        return rows.join(lookup, list(on), how)
    dtypes = dict(rows.dtypes)
    key_hash = xxhash64(*(col(name).try_cast(dtypes[name]) for name in on))
    if counts:
        hot_keys = [
            key
            for (key,) in lookup.orderBy(desc(counts))
            .select(key_hash)
            .take(_MAX_HOT_KEYS)
        ]
    else:
        (hot_keys,) = (
            rows.select(key_hash.alias("key"))
            .freqItems(["key"], 1 / _MAX_HOT_KEYS)
            .first()
        )
    num_salts = when(key_hash.isin(hot_keys), SALTS).otherwise(1)
    replicated_lookup = lookup.withColumn(
        "_copy", explode(sequence(lit(0), num_salts - 1))
    )
    salted_rows = rows.withColumn("_copy", pmod(spark_partition_id(), num_salts))
    return salted_rows.join(replicated_lookup.hint("merge"), [*on, "_copy"], how).drop(
        "_copy"
    )
