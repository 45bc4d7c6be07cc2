"""Queries for the standard monthly reports and dashboard."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tripmart.period import Period
from tripmart.plans import defaults
from tripmart.plans.defaults import MONTH, REPORTS
from tripmart.plans.inputs import Inputs, create_store
from tripmart.reporting import dashboard, reports, suite
from tripmart.runtime import materialize, work_folder
from tripmart.schemas import ZONE_LABELS
from tripmart.warehouse import dimensions, load, staging
from tripmart.warehouse.star import Warehouse

ZONE_REVENUE_SQL = """
    SELECT payment_type_desc, time_bucket, count(*) AS trips, sum(total_amount) AS revenue
    FROM fact_trip
    JOIN dim_location ON location_key = pickup_location_key
    JOIN dim_time_of_day ON time_key = pickup_time_key
    JOIN dim_payment_type USING (payment_type_key)
    WHERE zone_name = :zone
      AND pickup_date_key >= :since
      AND trip_distance >= :min_miles
    GROUP BY payment_type_desc, time_bucket;
"""


def daily_revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip count and revenue per day, with the monthly total as the first row."""
    trips = staging.valid_trips(Inputs(spark, data_dir).raw(MONTH), "total_amount")
    return reports.daily_revenue_rollup(staging.with_calendar_keys(trips))


def busiest_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the report borough's pickup hours by trip count, with the average total amount."""
    return reports.busiest_hours(_trips(spark, data_dir), REPORTS.borough)


def airport_weekend_nights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return count, average distance and average total amount of weekend-night airport trips."""
    return reports.airport_weekend_nights(_trips(spark, data_dir), REPORTS.night_hours)


def payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare cash and card trips for each pickup borough."""
    return reports.payment_mix(_trips(spark, data_dir))


def revenue_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top pickup zones that together account for up to 70% of revenue."""
    return reports.revenue_pareto(_trips(spark, data_dir), REPORTS.pareto_share)


def top_day_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 (day, pickup location) pairs by revenue."""
    inputs = Inputs(spark, data_dir)
    locations = dimensions.location_keys(inputs.raw(), inputs.zones())
    return reports.top_day_zones(
        _trips(spark, data_dir), locations, REPORTS.top_day_zones
    )


def trip_drill_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 most expensive trips from the main airport on the drill-through day."""
    day = REPORTS.drill_day
    trips = Inputs(spark, data_dir).pickups(
        Period(day, day), reports.DRILL_THROUGH_MEASURES
    )
    return reports.trip_drill_through(
        trips, day, REPORTS.drill_location, REPORTS.drill_trips
    )


def reconcile_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the warehouse and count mismatched aggregates between the trip and daily fact tables."""
    warehouse = _load_warehouse(spark, data_dir)
    return reports.reconcile_facts(warehouse.trips(MONTH), warehouse.daily_cells(MONTH))


def half_month_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each borough's revenue change from the first to the second half of the month."""
    return reports.half_month_change(_trips(spark, data_dir), REPORTS.split_day)


def run_report_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the warehouse, save all nine reports and return their control totals."""
    warehouse = _load_warehouse(spark, data_dir)
    report_store = create_store(spark, "reports")
    suite.run_report_suite(spark, warehouse.snapshot.path, report_store.path, REPORTS)
    return suite.control_totals(report_store.snapshot())


def run_chosen_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the warehouse, run only ``top_day_zones`` and drill through each row by its keys."""
    path = _load_warehouse(spark, data_dir).snapshot.path

    def run_report(name: str, **settings: Period | int) -> DataFrame:
        return suite.run_chosen_reports(
            spark, path, [name], suite.ReportSettings(**settings)
        )[name]

    def drill_through(rank: int, date_key: int, location_key: int) -> DataFrame:
        trips = run_report(
            "trip_drill_through", drill_day=date_key, drill_location=location_key
        )
        return trips.selectExpr(f"{rank} AS cell_place", "*")

    keys = ("pickup_date_key", "pickup_location_key")
    order_by = f"ORDER BY revenue DESC, pickup_date_key, {', '.join(ZONE_LABELS)}"
    day_zones = materialize(
        run_report("top_day_zones", period=MONTH).selectExpr(
            f"row_number() OVER ({order_by}) AS cell_place", *keys, *ZONE_LABELS
        )
    )
    # With nothing to drill into, fall back to dummy keys that match no rows but yield the schema.
    drill_keys = day_zones.select("cell_place", *keys).collect() or [(0, 0, 0)]
    trips = reduce(DataFrame.union, (drill_through(*row) for row in drill_keys))
    rank_expr = "row_number() OVER (PARTITION BY cell_place ORDER BY total_amount DESC, trip_id)"
    return day_zones.join(trips.selectExpr(f"{rank_expr} AS place", "*"), "cell_place")


def warehouse_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the warehouse and summarize one zone's longer trips with a parameterized SQL query."""
    return _load_warehouse(spark, data_dir).sql(
        ZONE_REVENUE_SQL, defaults.ZONE_REVENUE_PARAMS
    )


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month's trip count, revenue and revenue per trip."""
    return dashboard.kpi_summary(daily_revenue_rollup(spark, data_dir))


def revenue_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month's revenue as a daily time series."""
    return dashboard.revenue_by_day(daily_revenue_rollup(spark, data_dir))


def trips_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report borough's trip count by hour of day."""
    return dashboard.trips_by_hour(busiest_hours(spark, data_dir))


def avg_value_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report borough's average total amount by hour of day."""
    return dashboard.avg_value_by_hour(busiest_hours(spark, data_dir))


def payment_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cash and card percentages per requested borough, falling back to the busiest."""
    return dashboard.payment_split(
        payment_mix(spark, data_dir), defaults.REQUESTED_BOROUGHS
    )


def revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top zones ranked by revenue, with their cumulative revenue share."""
    return dashboard.revenue_concentration(revenue_pareto(spark, data_dir))


def airport_value_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the average total amount of weekend-night airport trips by hour and day."""
    return dashboard.airport_value_pivot(airport_weekend_nights(spark, data_dir))


def borough_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the half-month revenue change of three boroughs, ranked for a bar chart."""
    return dashboard.borough_change(
        half_month_change(spark, data_dir), defaults.COMPARED_BOROUGHS
    )


def publish_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the month's reports, publish the eight chart datasets and return their data points."""
    trips = _trips(spark, data_dir)
    report_store = create_store(spark, "reports")
    suite.save_reports(
        report_store, suite.summary_reports(lambda *roles: trips, REPORTS)
    )
    return dashboard.publish_dashboard(
        spark,
        report_store.path,
        work_folder(spark, "dashboard"),
        REPORTS.borough,
        defaults.COMPARED_BOROUGHS,
    )


def _trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).pickups(MONTH, measures=())


def _load_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    store = create_store(spark, "warehouse")
    load.load_warehouse(store, Inputs(spark, data_dir).staged(), keep_staging=False)
    return Warehouse(store.snapshot())
