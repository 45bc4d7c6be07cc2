"""Traffic analytics: flows between zones, trip speeds and demand surges."""

from __future__ import annotations

from datetime import timedelta
from fractions import Fraction

from pyspark.sql import DataFrame

from tripmart.functions import clock, numbers
from tripmart.functions.clock import DAY, HOUR, WEEK
from tripmart.functions.sql import aggregate, with_sql_columns
from tripmart.operators.running import exact_quantiles
from tripmart.period import Period
from tripmart.schemas import LOCATION_ID_COLUMNS
from tripmart.warehouse.staging import filter_by_pickup_period, valid_trips

SPEED_QUANTILES = {
    "p10_mph": Fraction(1, 10),
    "p50_mph": Fraction(1, 2),
    "p90_mph": Fraction(9, 10),
}


def route_matrix(raw_df: DataFrame) -> DataFrame:
    """Aggregate trips and revenue per route, with share and rank by origin and return trips."""
    routes_df = aggregate(
        valid_trips(raw_df, "total_amount")
        .dropna(subset=LOCATION_ID_COLUMNS)
        .groupBy(*LOCATION_ID_COLUMNS),
        trips="count(*)",
        revenue=numbers.exact_sum("total_amount"),
        avg_seconds="avg(seconds)",
    )
    origin_window = "PARTITION BY pulocationid"
    zone_pair_window = "PARTITION BY least({0}), greatest({0})".format(
        ", ".join(LOCATION_ID_COLUMNS)
    )
    return with_sql_columns(
        routes_df,
        origin_share=f"trips / sum(trips) OVER ({origin_window})",
        origin_rank=f"row_number() OVER ({origin_window} ORDER BY trips DESC, dolocationid)",
        return_trips=f"sum(trips) OVER ({zone_pair_window}) - IF(pulocationid = dolocationid, 0, trips)",
    )


def zone_net_flow(raw_df: DataFrame) -> DataFrame:
    """Compute arrivals minus departures per zone and hour, with a running total for each day."""
    events_df = valid_trips(raw_df).selectExpr(
        "stack(2, pulocationid, pickup_second, false, dolocationid, dropoff_second, true)"
        " AS (locationid, second, is_arrival)"
    )
    zone_events_df = with_sql_columns(
        events_df.dropna(subset="locationid"), hour=clock.floor_to("second", HOUR)
    )
    hourly_df = aggregate(
        zone_events_df.groupBy("locationid", "hour"),
        departures="count_if(NOT is_arrival)",
        arrivals="count_if(is_arrival)",
    )
    zone_day_window = (
        f"PARTITION BY locationid, {clock.floor_to('hour', DAY)} ORDER BY hour"
    )
    return hourly_df.selectExpr(
        "locationid",
        f"{clock.from_seconds('hour')} AS hour_start",
        "departures",
        "arrivals",
        "arrivals - departures AS net_flow",
        f"sum(arrivals - departures) OVER ({zone_day_window}) AS day_balance",
    )


def speed_percentiles(staged_df: DataFrame) -> DataFrame:
    """Compute exact p10, p50 and p90 speeds of moving trips by borough, weekend flag and hour."""
    group_exprs = {
        "borough": "pu_borough",
        "is_weekend": clock.is_weekend(clock.date_from_key("pickup_date_key")),
        "hour": "INT(pickup_time_key div 60)",
    }
    moving_trips_df = with_sql_columns(
        staged_df.filter("average_speed_mph > 0"), **group_exprs
    )
    quantiles_df = exact_quantiles(
        moving_trips_df, list(group_exprs), "average_speed_mph", SPEED_QUANTILES, 100
    )
    return quantiles_df.withColumnRenamed("size", "trips")


def hourly_pickups(raw_df: DataFrame, period: Period) -> DataFrame:
    """Count pickups per zone and ``hour`` (its start in epoch seconds), omitting empty hours."""
    trips_df = valid_trips(filter_by_pickup_period(raw_df, period)).dropna(
        subset="pulocationid"
    )
    with_hour_df = with_sql_columns(
        trips_df, hour=clock.floor_to("pickup_second", HOUR)
    )
    return aggregate(with_hour_df.groupBy("pulocationid", "hour"), trips="count(*)")


def demand_surges(
    raw_df: DataFrame,
    period: Period,
    min_trips: int = 5,
    factor: float = 3,
    weeks: int = 4,
) -> DataFrame:
    """Find zone-hours with at least ``min_trips`` pickups and ``factor`` times the baseline.

    The baseline is the mean for the same zone and hour of week over the previous ``weeks`` weeks.
    """
    hourly_df = hourly_pickups(
        raw_df, Period(period.first - timedelta(weeks=weeks), period.last)
    )
    baseline_window = (
        f"PARTITION BY pulocationid, pmod(hour, {WEEK}) ORDER BY hour "
        f"RANGE BETWEEN {weeks * WEEK} PRECEDING AND {WEEK} PRECEDING"
    )
    return (
        with_sql_columns(
            hourly_df,
            usual_trips=f"coalesce(sum(trips) OVER ({baseline_window}), 0) / {weeks}",
        )
        .filter(f"hour >= {period.start_second}")
        .filter(f"trips >= {min_trips} AND trips >= {factor} * usual_trips")
        .selectExpr(
            "pulocationid",
            f"{clock.from_seconds('hour')} AS hour_start",
            "trips",
            "usual_trips",
            "trips - usual_trips AS extra_trips",
        )
    )
