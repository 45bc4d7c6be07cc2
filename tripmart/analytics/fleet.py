"""Fleet utilization: concurrent trips and wait times between trips."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tripmart.functions import clock
from tripmart.functions.clock import MINUTE
from tripmart.functions.sql import aggregate, with_sql_columns
from tripmart.operators.intervals import count_overlaps, join_next_event
from tripmart.operators.series import fill_series
from tripmart.period import Period
from tripmart.warehouse.facts import ENDS_SAME_DAY
from tripmart.warehouse.staging import valid_trips


def fleet_concurrency(raw: DataFrame, period: Period) -> DataFrame:
    """Count each vendor's open trips per minute of ``period``, including trips spanning midnight.

    A trip is open from its pickup minute (inclusive) to its dropoff minute (exclusive). It becomes
    two events regardless of duration, and each vendor's running sum has one row per minute.
    """
    overlapping_trips = raw.filter(
        f"tpep_pickup_datetime < {clock.from_seconds(f'{period.end_second}L')}"
        f" AND tpep_dropoff_datetime > {clock.from_seconds(f'{period.start_second}L')}"
    )
    clipped_trips = with_sql_columns(
        valid_trips(overlapping_trips),
        opens=f"greatest({clock.floor_to('pickup_second', MINUTE)}, {period.start_second})",
        closes=f"least({clock.floor_to('dropoff_second', MINUTE)}, {period.end_second})",
    )
    events = (
        clipped_trips.filter("opens < closes")
        .selectExpr("vendorid", "stack(2, opens, 1, closes, -1) AS (minute, change)")
        .filter(f"minute < {period.end_second}")
    )
    deltas = aggregate(events.groupBy("vendorid", "minute"), change="sum(change)")
    return fill_series(deltas, ["vendorid"], "minute", period.every(MINUTE)).selectExpr(
        "vendorid",
        f"{clock.from_seconds('minute')} AS minute_start",
        "sum(change) OVER (PARTITION BY vendorid ORDER BY minute) AS open_trips",
    )


def open_trips_by_hour(staged: DataFrame) -> DataFrame:
    """Compute the daily fact's open-trip count at each hour's start, per day and pickup borough."""
    trips = with_sql_columns(
        staged,
        first_hour="(pickup_time_key + 59) div 60",
        last_hour=f"IF({ENDS_SAME_DAY}, dropoff_time_key div 60, -1)",
    )
    span_counts = aggregate(
        trips.groupBy("pickup_date_key", "pu_borough", "first_hour", "last_hour"),
        trips="count(*)",
    )
    group_exprs = {
        "full_date": clock.date_from_key("pickup_date_key"),
        "borough": "pu_borough",
        "hour": "explode(sequence(0, 23))",
    }
    return aggregate(
        with_sql_columns(span_counts, **group_exprs).groupBy(*group_exprs),
        open_trips="sum(IF(hour BETWEEN first_hour AND last_hour, trips, 0))",
    )


def concurrent_trips_at_pickup(raw: DataFrame) -> DataFrame:
    """For each trip, count other trips from its pickup zone open at pickup or overlapping it."""
    trips = valid_trips(raw).dropna(subset="pulocationid")
    overlap_counts = count_overlaps(
        trips, "trip_id", ["pulocationid"], "pickup_second", "dropoff_second"
    )
    return overlap_counts.selectExpr(
        "trip_id",
        "pulocationid",
        "open_at_start AS open_at_pickup",
        "overlapping AS overlapping_trips",
    )


def next_pickup_wait(raw: DataFrame, max_wait: int = 3600) -> DataFrame:
    """Find each trip's next same-vendor pickup in its dropoff zone within ``max_wait`` seconds."""
    trips = valid_trips(raw)
    dropoffs = trips.selectExpr(
        "trip_id", "vendorid", "dolocationid zone", "dropoff_second second"
    )
    pickups = trips.selectExpr(
        "trip_id", "vendorid", "pulocationid zone", "pickup_second second"
    )
    next_pickups = join_next_event(
        dropoffs, pickups, "trip_id", ["zone", "vendorid"], "second", max_wait
    )
    return next_pickups.selectExpr(
        "trip_id", "next_id next_trip_id", "next_time - second AS wait_seconds"
    )
