"""Run the standard reports together and save their results."""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass
from datetime import date
from decimal import Decimal
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from tripmart.functions.sql import aggregate
from tripmart.period import Period
from tripmart.reporting import reports
from tripmart.runtime import run_concurrently
from tripmart.sources.store import Snapshot, Table, TableStore
from tripmart.warehouse import model
from tripmart.warehouse.model import (
    PAYMENT_TYPE,
    PICKUP_LOCATION,
    TRIP_CHARACTERISTICS,
    VENDOR,
)
from tripmart.warehouse.star import Warehouse

log = logging.getLogger(__name__)

Reports = Mapping[str, Callable[[], DataFrame]]

# Maps each report to the column summed for its control total.
CONTROL_COLUMNS = {
    "daily_revenue_rollup": "revenue",
    "busiest_hours": "trips",
    "airport_weekend_nights": "trips",
    "payment_mix": "trips_total",
    "revenue_pareto": "revenue",
    "top_day_zones": "revenue",
    "trip_drill_through": "total_amount",
    "reconcile_facts": "compared_cells",
    "half_month_change": "diff_rev",
}
# Settings that each report requires and that have no default.
REQUIRED_SETTINGS = dict.fromkeys(CONTROL_COLUMNS, ("period",)) | {
    "busiest_hours": ("period", "borough"),
    "trip_drill_through": ("drill_day", "drill_location"),
}
ALL_REPORTS = tuple(CONTROL_COLUMNS)


class ReportSelectionError(ValueError):
    """Raised when a requested report does not exist or is missing a required setting."""


@dataclass(frozen=True)
class ReportSettings:
    """Reporting period and report parameters. Only those the selected reports use are required."""

    period: Period | None = None
    borough: str | None = None
    drill_day: date | int | None = None
    drill_location: tuple[str, str, str] | int | None = None
    night_hours: tuple[int, int] = (20, 23)
    pareto_share: Decimal = Decimal("0.70")
    top_day_zones: int = 10
    drill_trips: int = 50
    split_day: int = 15


def summary_reports(
    read_trips: Callable[..., DataFrame], settings: ReportSettings
) -> Reports:
    """Return builders for the six dashboard reports, which depend only on trips.

    ``read_trips`` takes the dimension roles whose labels a report uses and returns the period's
    trips.
    """
    return {
        "daily_revenue_rollup": lambda: reports.daily_revenue_rollup(read_trips()),
        "busiest_hours": lambda: reports.busiest_hours(
            read_trips(PICKUP_LOCATION), settings.borough
        ),
        "airport_weekend_nights": lambda: reports.airport_weekend_nights(
            read_trips(TRIP_CHARACTERISTICS), settings.night_hours
        ),
        "payment_mix": lambda: reports.payment_mix(
            read_trips(PICKUP_LOCATION, PAYMENT_TYPE)
        ),
        "revenue_pareto": lambda: reports.revenue_pareto(
            read_trips(PICKUP_LOCATION), settings.pareto_share
        ),
        "half_month_change": lambda: reports.half_month_change(
            read_trips(PICKUP_LOCATION), settings.split_day
        ),
    }


def standard_reports(
    warehouse: Warehouse, settings: ReportSettings, names: Collection[str] = ALL_REPORTS
) -> Reports:
    """Return builders for the named reports, all reading the same warehouse snapshot.

    Each report joins only the dimensions it needs.
    """
    for name in names:
        if name not in ALL_REPORTS:
            choices = ", ".join(ALL_REPORTS)
            raise ReportSelectionError(
                f"There is no report {name}; choose from {choices}"
            )
        if missing := [
            s for s in REQUIRED_SETTINGS[name] if getattr(settings, s) is None
        ]:
            raise ReportSelectionError(
                f"The report {name} needs {' and '.join(missing)}"
            )
    read_trips = partial(warehouse.trips, settings.period)
    builders = {
        **summary_reports(read_trips, settings),
        "top_day_zones": lambda: reports.top_day_zones(
            read_trips(PICKUP_LOCATION),
            warehouse.read(model.DIM_LOCATION),
            settings.top_day_zones,
        ),
        "trip_drill_through": lambda: reports.trip_drill_through(
            warehouse.trips_on(
                [settings.drill_day], PICKUP_LOCATION, VENDOR, PAYMENT_TYPE
            ),
            settings.drill_day,
            settings.drill_location,
            settings.drill_trips,
        ),
        "reconcile_facts": lambda: reports.reconcile_facts(
            read_trips(), warehouse.daily_cells(settings.period)
        ),
    }
    return {name: builders[name] for name in names}


def save_reports(store: TableStore, builders: Reports) -> dict[str, str]:
    """Run reports concurrently, replace the saved results, and return errors by report name.

    A failed report does not stop the others. It is omitted from the new snapshot so that stale
    results from an earlier run are not mistaken for current ones.
    """
    failures: dict[str, str] = {}
    with store.update(start_empty=True) as draft:

        def save_report(name: str) -> None:
            try:
                draft.write(Table(name), builders[name]())
            except Exception as error:
                log.error("Report %s failed: %s", name, error)
                failures[name] = str(error)

        run_concurrently(
            store.spark, {name: partial(save_report, name) for name in builders}
        )
        draft.properties["failures"] = failures
    return failures


def run_report_suite(
    spark: SparkSession,
    warehouse_path: str,
    results_path: str,
    settings: ReportSettings,
    names: Collection[str] = ALL_REPORTS,
) -> dict[str, str]:
    """Run and save the named warehouse reports (all nine by default) and return any failures."""
    builders = standard_reports(Warehouse.open(spark, warehouse_path), settings, names)
    return save_reports(TableStore(spark, results_path), builders)


def run_chosen_reports(
    spark: SparkSession,
    warehouse_path: str,
    names: Collection[str],
    settings: ReportSettings,
) -> dict[str, DataFrame]:
    """Return the selected warehouse reports as DataFrames keyed by name, without saving them."""
    builders = standard_reports(Warehouse.open(spark, warehouse_path), settings, names)
    return {name: build_report() for name, build_report in builders.items()}


def control_totals(
    results: Snapshot, names: Collection[str] = ALL_REPORTS
) -> DataFrame:
    """Return each saved report's row count and control total, or nulls if the report failed."""

    def compute_totals(name: str, column: str) -> DataFrame:
        if Table(name) not in results:
            return results.spark.sql(
                f"SELECT '{name}' report, NULL row_count, NULL control_total"
            )
        return aggregate(
            results.read(Table(name)),
            report=f"'{name}'",
            row_count="count(*)",
            control_total=f"CAST(coalesce(sum({column}), 0) AS DECIMAL(24,2))",
        )

    return reduce(
        DataFrame.union, (compute_totals(name, CONTROL_COLUMNS[name]) for name in names)
    )
