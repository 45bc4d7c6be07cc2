"""Exact and approximate queries on revenue, traffic, the fleet and the zone network."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripmart.analytics import estimates, fleet, network, revenue, traffic
from tripmart.plans import defaults
from tripmart.plans.inputs import Inputs, create_store
from tripmart.warehouse import facts


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trips and revenue by month, borough, vendor and payment type, with all subtotals."""
    return revenue.revenue_cube(Inputs(spark, data_dir).pickups())


def daily_fact_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the daily fact table to months, quarters and years."""
    daily_fact = facts.fact_daily_zone_vendor(
        Inputs(spark, data_dir).pickups(), facts.CELL_LABEL_COLUMNS
    )
    return revenue.daily_fact_rollup(daily_fact)


def drill_through_all_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 most expensive trips per day and pickup location."""
    staged = Inputs(spark, data_dir).pickups()
    return revenue.drill_through_all_cells(staged, defaults.REPORTS.drill_trips)


def tip_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize card tips by party size, time of day and weekend flag."""
    return revenue.tip_profile(Inputs(spark, data_dir).raw())


def surcharge_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the collected and refunded amounts of each tax, toll and fee by vendor and month."""
    return revenue.surcharge_breakdown(Inputs(spark, data_dir).raw())


def zone_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue per zone for the summer, with trailing week, change and rank."""
    return revenue.zone_revenue_trend(Inputs(spark, data_dir).raw(), defaults.SUMMER)


def year_over_year_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each borough's months year over year, across the current and legacy schemas."""
    inputs = Inputs(spark, data_dir)
    year = defaults.MONTH.first.year
    return revenue.year_over_year_change(inputs.history(), inputs.zones(), year)


def route_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return traffic and revenue between zones, with each route's share and rank by origin."""
    return traffic.route_matrix(Inputs(spark, data_dir).raw())


def zone_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly net flow of cabs for each zone."""
    return traffic.zone_net_flow(Inputs(spark, data_dir).raw())


def speed_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact speed percentiles per borough and hour."""
    return traffic.speed_percentiles(Inputs(spark, data_dir).pickups())


def demand_surges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect zone-hours in which pickups far exceed the baseline of the preceding weeks."""
    return traffic.demand_surges(Inputs(spark, data_dir).raw(), defaults.SURGE_PERIOD)


def fleet_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active trips per vendor for every minute of the month."""
    return fleet.fleet_concurrency(Inputs(spark, data_dir).raw(), defaults.MONTH)


def open_trips_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trips active at the start of each hour, per day and pickup borough."""
    return fleet.open_trips_by_hour(Inputs(spark, data_dir).pickups())


def concurrent_trips_at_pickup(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each trip, count same-zone trips that are active at its pickup and that overlap it."""
    return fleet.concurrent_trips_at_pickup(Inputs(spark, data_dir).raw())


def next_pickup_wait(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the wait from each dropoff to the same vendor's next pickup in that zone."""
    return fleet.next_pickup_wait(Inputs(spark, data_dir).raw())


def zone_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score zones by PageRank over the trip graph."""
    return network.zone_rank(Inputs(spark, data_dir).raw())


def zone_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute travel times between zones, including pairs with no direct trips."""
    return network.zone_travel_times(Inputs(spark, data_dir).raw())


def zone_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect service areas: communities of zones whose trips are mostly internal."""
    inputs = Inputs(spark, data_dir)
    return network.zone_communities(inputs.raw(), inputs.lookup())


def approx_total_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail quantiles of the trip total, per pickup zone and citywide."""
    return estimates.approx_total_quantiles(Inputs(spark, data_dir).raw())


def approx_distinct_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save daily route sketches and estimate distinct route counts per day, month and overall."""
    sketches = estimates.daily_route_sketches(Inputs(spark, data_dir).raw())
    stored = create_store(spark, "sketches").save(estimates.ROUTE_SKETCHES, sketches)
    return estimates.approx_distinct_routes(stored)


def approx_heavy_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: route-hour combinations with a significant share of all trips."""
    return estimates.heavy_routes(Inputs(spark, data_dir).raw())


def sampled_revenue_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save an equal-size sample per borough and return the revenue estimate and standard error."""
    sample = estimates.revenue_sample(
        Inputs(spark, data_dir).pickups(), seed=defaults.SEED
    )
    stored = create_store(spark, "sample").save(estimates.REVENUE_SAMPLE, sample)
    return estimates.sampled_revenue_estimate(stored)
