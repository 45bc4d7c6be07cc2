"""Distributed consecutive row numbering.

An unpartitioned ``row_number`` runs in a single task. Instead, rows are range-partitioned, each
partition is counted, and every task numbers its own partition from a cumulative offset.
"""

from __future__ import annotations

from itertools import accumulate

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, monotonically_increasing_id, spark_partition_id

from tripmart.runtime import checkpoint

# monotonically_increasing_id stores a row's position within its partition in the low 33 bits.
_POSITION_MASK = 2**33 - 1


def freeze_order(df: DataFrame, *order_by: str) -> DataFrame:
    """Sort rows by a unique key and checkpoint them to keep the partitioning stable.

    Spark resamples range boundaries for every job. The checkpoint ensures that counting and
    numbering see the same partitions, even when a task is retried.
    """
    return checkpoint(df.orderBy(*order_by))


def number_rows(ordered_df: DataFrame, output_col: str) -> DataFrame:
    """Add consecutive 1-based row numbers to the output of ``freeze_order``, or a filter of it."""
    sizes = dict(ordered_df.groupBy(spark_partition_id()).count().collect())
    offsets = accumulate(
        (sizes.get(p, 0) for p in range(max(sizes, default=0))), initial=1
    )
    partition_offset = lit(np.fromiter(offsets, np.int64))[spark_partition_id()]
    position = monotonically_increasing_id().bitwiseAND(_POSITION_MASK)
    return ordered_df.withColumn(output_col, partition_offset + position)
