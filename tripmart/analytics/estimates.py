"""Approximate analytics based on small mergeable sketches and samples."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame

from tripmart.functions import clock
from tripmart.functions.sql import aggregate, with_sql_columns, literal
from tripmart.operators.sampling import sample_strata
from tripmart.period import Period
from tripmart.schemas import LOCATION_ID_COLUMNS
from tripmart.sources.store import Table
from tripmart.warehouse.staging import valid_trips

ROUTE_SKETCHES = Table("route_sketches", ("pickup_date",))
REVENUE_SAMPLE = Table("revenue_sample", ("trip_id",))

TICKET_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# 2**14 registers give a standard error below one percent.
_SKETCH_BITS = 14
_SKETCH_MERGE_AGGREGATES = {
    "trips": "coalesce(sum(trips), 0)",
    "routes": "hll_sketch_estimate(hll_union_agg(sketch))",
}


def approx_total_quantiles(raw: DataFrame, rank_error: float = 0.002) -> DataFrame:
    """Estimate p50, p90 and p99 of ``total_amount`` per pickup zone and citywide (null zone).

    Each estimate is a value from its group, with a relative rank error of at most ``rank_error``.
    """
    trips = valid_trips(raw, "total_amount").dropna(subset="pulocationid")
    probabilities = ", ".join(map(str, TICKET_QUANTILES.values()))
    zone_stats = aggregate(
        trips.rollup("pulocationid"),
        trips="count(*)",
        found=f"percentile_approx(total_amount, array({probabilities}), {round(4 / rank_error)})",
    )
    quantile_exprs = (
        f"found[{i}] AS {name}" for i, name in enumerate(TICKET_QUANTILES)
    )
    return zone_stats.selectExpr("pulocationid", "trips", *quantile_exprs)


def daily_route_sketches(raw: DataFrame) -> DataFrame:
    """Return each day's trip count and a HyperLogLog ``sketch`` of its routes (at most 16 KB)."""
    return aggregate(
        valid_trips(raw).dropna(subset=LOCATION_ID_COLUMNS).groupBy("pickup_date"),
        trips="count(*)",
        sketch=f"hll_sketch_agg(xxhash64({', '.join(LOCATION_ID_COLUMNS)}), {_SKETCH_BITS})",
    )


def estimate_routes_in_period(sketches: DataFrame, period: Period) -> DataFrame:
    """Count trips and estimate distinct routes in ``period`` using only the daily sketches."""
    period_sketches = sketches.filter(
        f"pickup_date BETWEEN {literal(period.first)} AND {literal(period.last)}"
    )
    return aggregate(period_sketches, **_SKETCH_MERGE_AGGREGATES)


def approx_distinct_routes(sketches: DataFrame) -> DataFrame:
    """Count trips and estimate distinct routes per day, per month and overall (``all``)."""
    period_expr = f"explode(array(STRING(pickup_date), {clock.month_label('pickup_date')}, 'all'))"
    return aggregate(
        with_sql_columns(sketches, period=period_expr).groupBy("period"),
        **_SKETCH_MERGE_AGGREGATES,
    )


def heavy_routes(raw: DataFrame, min_share: Decimal = Decimal("0.0004")) -> DataFrame:
    """Return the heavy hitters: (route, hour of day) pairs with at least ``min_share`` of trips.

    There are only zones x zones x 24 combinations, so each task's partial counts are already
    bounded in size. Merging them is as cheap as merging sketches and gives exact results.
    """
    trips = with_sql_columns(
        valid_trips(raw).dropna(subset=LOCATION_ID_COLUMNS), hour="pickup_hour"
    )
    route_hour_counts = aggregate(
        trips.groupBy(*LOCATION_ID_COLUMNS, "hour"), trips="count(*)"
    )
    total_trips = aggregate(route_hour_counts, all_trips="sum(trips)").scalar()
    return route_hour_counts.withColumn("all_trips", total_trips).filter(
        f"trips >= all_trips * {min_share}BD"
    )


def revenue_sample(
    staged: DataFrame, per_borough: int = 2000, seed: int = 0
) -> DataFrame:
    """Sample trips stratified by pickup borough, with equal allocation and sampling weights."""
    trips = staged.selectExpr("trip_id", "pu_borough AS borough", "total_amount")
    return sample_strata(trips, ["borough"], per_borough, seed, ["trip_id"])


def sampled_revenue_estimate(sample: DataFrame) -> DataFrame:
    """Estimate each borough's revenue and its standard error using only ``revenue_sample``."""
    borough_stats = aggregate(
        sample.groupBy("borough"),
        trips="max(population)",
        sampled="count(*)",
        revenue="DOUBLE(sum(total_amount))",
        mean="DOUBLE(sum(total_amount)) / nullif(count(total_amount), 0)",
        spread="stddev_samp(total_amount)",
    )
    std_error_expr = "trips * spread * sqrt((1 - sampled / trips) / sampled)"
    return borough_stats.selectExpr(
        "borough",
        "trips",
        "sampled",
        "IF(sampled = trips, revenue, trips * mean) AS est_revenue",
        f"IF(sampled = trips, 0D, {std_error_expr}) AS std_error",
    )
