"""Build the trip and daily fact tables.

The grain of the daily fact is a *cell*: one pickup date, vendor and pickup location. The warehouse
uses surrogate keys for vendor and location, but daily measures can also be grouped by their labels.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from tripmart.functions.numbers import DecimalSpec, from_units, exact_sum, to_units
from tripmart.functions.sql import aggregate, with_sql_columns
from tripmart.operators.skew import join_lookup
from tripmart.schemas import NUMERIC_COLUMNS, PICKUP_LABELS
from tripmart.sources.store import Table
from tripmart.warehouse import model

Dimensions = Mapping[Table, DataFrame]

CELL_KEY_COLUMNS = model.FACT_DAILY.key
CELL_LABEL_COLUMNS = ("date_key", "vendor_name", *PICKUP_LABELS)

# Maps each daily sum column to its source trip measure and decimal type.
DAILY_SUMS = {
    "total_trip_distance": ("trip_distance", DecimalSpec(14, 3)),
    "total_fare_amount": ("fare_amount", DecimalSpec(14, 2)),
    "total_total_amount": ("total_amount", DecimalSpec(14, 2)),
    "total_tip_amount": ("tip_amount", DecimalSpec(14, 2)),
    "total_tolls_amount": ("tolls_amount", DecimalSpec(14, 2)),
    "total_duration_minutes": ("trip_duration_minutes", DecimalSpec(14, 2)),
}
# Minutes of the day (09:00 and 18:00) at which in-progress trips are counted.
SNAPSHOT_MINUTES = {
    "open_trips_at_peak_hour_morning": 540,
    "open_trips_at_peak_hour_night": 1080,
}
DAILY_MEASURES = (
    "trips_count",
    *DAILY_SUMS,
    "max_simultaneous_trips",
    *SNAPSHOT_MINUTES,
)
# Derived trip measures required by the daily fact.
SUMMED_MEASURES = ("trip_duration_minutes",)

ENDS_SAME_DAY = "dropoff_date_key = pickup_date_key"


def with_keys(
    trips: DataFrame, dimensions: Dimensions, roles: Sequence[model.Role]
) -> DataFrame:
    """Join staged trips to the dimensions to add surrogate keys.

    Unmatched trips are kept with a null key, which the foreign key check detects.
    """
    for role in roles:
        if role.needs_lookup:
            trips = join_lookup(trips, _alias_for_role(dimensions, role), role.columns)
    return trips


def with_labels(
    fact: DataFrame, dimensions: Dimensions, roles: Sequence[model.Role]
) -> DataFrame:
    """Join a fact to its dimensions to add labels and flags under their staging column names."""
    for role in roles:
        if role.needs_lookup:
            fact = join_lookup(
                fact, _alias_for_role(dimensions, role), [role.key], "inner"
            )
    return fact


def fact_trip(trips: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Build one fact row per staged trip, with its id, eleven foreign keys and fifteen measures."""
    foreign_keys = (role.key for role in model.TRIP_ROLES)
    return with_keys(trips, dimensions, model.TRIP_ROLES).selectExpr(
        "trip_id", *foreign_keys, *NUMERIC_COLUMNS, *model.MEASURES
    )


def with_date_key(trips: DataFrame) -> DataFrame:
    """Add the daily fact's ``date_key``, which is the trip's pickup date key."""
    return with_sql_columns(trips, date_key="pickup_date_key")


def get_distinct_cells(
    trips: DataFrame, grain: Sequence[str] = CELL_KEY_COLUMNS
) -> DataFrame:
    return with_date_key(trips).select(*grain).distinct()


def filter_trips_by_cells(cells: DataFrame, trips: DataFrame) -> DataFrame:
    """Return the trips whose dimension keys match one of the given stored cells."""
    return join_lookup(
        with_date_key(trips),
        cells.select(*CELL_KEY_COLUMNS),
        CELL_KEY_COLUMNS,
        "left_semi",
    )


def is_open_at(minute: int) -> str:
    """Return a SQL predicate for same-day trips in progress at ``minute``, bounds inclusive."""
    return f"{ENDS_SAME_DAY} AND {minute} BETWEEN pickup_time_key AND dropoff_time_key"


def daily_totals(
    trips: DataFrame, grain: Sequence[str] = CELL_KEY_COLUMNS
) -> DataFrame:
    """Aggregate the nine additive measures per cell (all except peak concurrency)."""
    return aggregate(
        with_date_key(trips).groupBy(*grain),
        trips_count="count(*)",
        **{
            name: exact_sum(measure, spec)
            for name, (measure, spec) in DAILY_SUMS.items()
        },
        **{
            name: f"count_if({is_open_at(minute)})"
            for name, minute in SNAPSHOT_MINUTES.items()
        },
    )


def minute_totals(
    trips: DataFrame, grain: Sequence[str] = CELL_KEY_COLUMNS
) -> DataFrame:
    """Sum trip measures by cell and pickup ``minute``, with pickups minus dropoffs as ``change``.

    Sums are scaled integers, so they can be re-aggregated. A trip that crosses midnight has no
    dropoff on its pickup date, so it stays in progress for the rest of that day.
    """
    measure_exprs = {
        "trips_count": "1",
        **{
            name: to_units(measure, spec)
            for name, (measure, spec) in DAILY_SUMS.items()
        },
        **{
            name: f"INT({is_open_at(minute)})"
            for name, minute in SNAPSHOT_MINUTES.items()
        },
    }
    pickup_exprs = ["pickup_time_key", "1", *measure_exprs.values()]
    dropoff_exprs = [
        "dropoff_time_key",
        f"IF({ENDS_SAME_DAY}, -1, 0)",
        *("NULL" for _ in measure_exprs),
    ]
    events = with_date_key(trips).selectExpr(
        *grain,
        f"stack(2, {', '.join(pickup_exprs + dropoff_exprs)}) AS (minute, change, {', '.join(measure_exprs)})",
    )
    return merge_minute_totals(events, grain)


def merge_minute_totals(
    totals: DataFrame, grain: Sequence[str] = CELL_KEY_COLUMNS
) -> DataFrame:
    """Sum ``minute_totals`` rows by cell and minute."""
    group_columns = [*grain, "minute"]
    sum_exprs = {
        name: f"sum({name})" for name in totals.columns if name not in group_columns
    }
    return aggregate(totals.groupBy(*group_columns), **sum_exprs)


def roll_up_minute_totals(
    totals: DataFrame, grain: Sequence[str] = CELL_KEY_COLUMNS
) -> DataFrame:
    """Roll ``minute_totals`` up to daily measures; the peak is the max running sum of ``change``.

    Pre-aggregating by minute limits the window sort to 1,440 rows per cell, regardless of volume.
    """
    window = f"PARTITION BY {', '.join(grain)} ORDER BY minute ROWS UNBOUNDED PRECEDING"
    return aggregate(
        with_sql_columns(totals, under_way=f"sum(change) OVER ({window})").groupBy(
            *grain
        ),
        trips_count="sum(trips_count)",
        **{
            name: from_units(f"sum({name})", spec)
            for name, (_, spec) in DAILY_SUMS.items()
        },
        max_simultaneous_trips="max(under_way)",
        **{name: f"sum({name})" for name in SNAPSHOT_MINUTES},
    )


def fact_daily_zone_vendor(
    trips: DataFrame, grain: Sequence[str] = CELL_KEY_COLUMNS
) -> DataFrame:
    """Compute totals, peak concurrency and in-progress counts per non-empty cell in one scan."""
    return roll_up_minute_totals(minute_totals(trips, grain), grain)


def _alias_for_role(dimensions: Dimensions, role: model.Role) -> DataFrame:
    """Select a dimension's surrogate and natural keys, aliased to the role's column names."""
    table = role.dimension
    members = dimensions[table].select(*table.key, *model.NATURAL_KEYS[table])
    return members.toDF(role.key, *role.columns)
