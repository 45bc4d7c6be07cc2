"""Plan the file layout of trip fact partitions that are too large for a single file.

By default, Spark splits a large daily partition in read order, so every file contains every
location. This module clusters locations into buckets of contiguous keys, each holding about one
file of trips per day. A drill-through query reads only its bucket and skips the other files using
their statistics. A skewed location that exceeds one file is still written by multiple tasks.
"""

from __future__ import annotations

import math
from dataclasses import replace
from itertools import accumulate

from pyspark.sql import DataFrame

from tripmart.functions.sql import with_sql_columns
from tripmart.sources.store import ROWS_PER_FILE, Draft, Snapshot, Table
from tripmart.warehouse import facts, model

_TRIP_RANGE_PROPERTY = "trip_stretch"
# Maximum number of key ranges in the trip count histogram, regardless of location cardinality.
_KEY_RANGES = 1024


def plan_trip_layout(
    draft: Draft, staged: DataFrame, dimensions: facts.Dimensions
) -> Table:
    """Return the trip fact table with buckets sized for ``staged``, saved for later corrections."""
    # Weight days by trip count so that a few outlier dates don't drag down the average size.
    daily_counts = staged.groupBy("pickup_date_key").count()
    (weighted_avg_trips,) = daily_counts.selectExpr(
        "nvl(sum(DOUBLE(count) * count) / sum(count), 0)"
    ).first()
    files_per_day = math.ceil(weighted_avg_trips / ROWS_PER_FILE)
    if files_per_day > 1:
        draft.properties[_TRIP_RANGE_PROPERTY] = _balanced_ranges_sql(
            staged, dimensions, files_per_day
        )
    return get_trip_layout(draft)


def get_trip_layout(snapshot: Snapshot) -> Table:
    """Return the trip fact table with its most recently planned buckets, if any."""
    partitioning = model.FACT_TRIP.partitioning
    bucket_sql = snapshot.properties.get(_TRIP_RANGE_PROPERTY, partitioning.stretch)
    return replace(
        model.FACT_TRIP, partitioning=replace(partitioning, stretch=bucket_sql)
    )


def _balanced_ranges_sql(
    staged: DataFrame, dimensions: facts.Dimensions, num_buckets: int
) -> str:
    """Return SQL for a trip's bucket id. Locations added later share one extra bucket."""
    (max_key,) = dimensions[model.DIM_LOCATION].selectExpr("max(location_key)").first()
    range_width = max_key // _KEY_RANGES + 1
    key_range_sql = f"INT({model.PICKUP_LOCATION.key} DIV {range_width})"
    keyed = facts.with_keys(staged, dimensions, [model.PICKUP_LOCATION])
    counts_by_range = dict(
        with_sql_columns(keyed, key_range=key_range_sql)
        .groupBy("key_range")
        .count()
        .collect()
    )
    histogram = [
        counts_by_range.get(range_id, 0)
        for range_id in range(max_key // range_width + 1)
    ]
    total = sum(counts_by_range.values())
    # Bucket each range by its cumulative midpoint, which separates a skewed range from the next.
    bucket_ids = (
        num_buckets * (2 * cumulative - n) // (2 * total)
        for n, cumulative in zip(histogram, accumulate(histogram))
    )
    return f"get(array({', '.join(map(str, bucket_ids))}), {key_range_sql})"
