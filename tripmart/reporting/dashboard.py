"""The eight chart datasets of the monthly dashboard, each derived from one report's result."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tripmart.functions import labels, numbers
from tripmart.functions.numbers import DecimalSpec
from tripmart.functions.sql import aggregate, with_sql_columns, literal
from tripmart.operators.ranking import first_per_group
from tripmart.runtime import run_concurrently
from tripmart.sources.folder import Folder
from tripmart.sources.store import Snapshot, Table, TableStore

log = logging.getLogger(__name__)

POINT_SCHEMA = (
    "dataset string, label string, series string, place int, amount decimal(26,6)"
)


class MissingReportError(LookupError):
    """Raised when a report or column the dashboard requires is missing from the saved results."""


def kpi_summary(rollup: DataFrame) -> DataFrame:
    """Return trips, revenue and revenue per trip from the total row, falling back to daily sums."""

    def total_expr(column: str) -> str:
        return f"coalesce(max({column}) FILTER (WHERE full_date IS NULL), sum({column}), 0)"

    totals = aggregate(
        rollup,
        trips=total_expr("trips"),
        revenue=f"CAST({total_expr('revenue')} AS {numbers.MONEY_SUM})",
    )
    return with_sql_columns(
        totals, avg_value=numbers.ratio("revenue", "trips", DecimalSpec(14, 2))
    )


def revenue_by_day(rollup: DataFrame) -> DataFrame:
    """Return daily revenue ordered by date. Days without trips are not filled in."""
    return (
        rollup.filter("full_date IS NOT NULL")
        .select("full_date", "revenue")
        .orderBy("full_date")
    )


def trips_by_hour(busiest_hours: DataFrame) -> DataFrame:
    return busiest_hours.select("hour", "trips").orderBy("hour")


def avg_value_by_hour(busiest_hours: DataFrame) -> DataFrame:
    return busiest_hours.select("hour", "avg_total").orderBy("hour")


def payment_split(payment_mix: DataFrame, boroughs: Sequence[str]) -> DataFrame:
    """Return cash and card trips as percentages of their sum for each requested borough.

    Names are matched case-insensitively. An unmatched name falls back to the busiest borough.
    """
    stack_rows = [
        f"{literal(b)}, {labels.is_any_of('borough', b)}"
        for b in dict.fromkeys(boroughs)
    ]
    candidates = payment_mix.selectExpr(
        "*",
        f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (requested, is_match)",
    )
    order_by = "is_match DESC, trips_total DESC, borough"
    paid_trips = "trips_cash + trips_card"
    return first_per_group(candidates, ["requested"], order_by).selectExpr(
        "requested",
        "borough",
        "trips_cash",
        "trips_card",
        f"{numbers.percent('trips_cash', paid_trips, DecimalSpec(4, 1))} AS cash_pct",
        f"{numbers.percent('trips_card', paid_trips, DecimalSpec(4, 1))} AS card_pct",
    )


def revenue_concentration(pareto: DataFrame) -> DataFrame:
    """Return the top zones with their cumulative revenue share and zero-based rank (``place``)."""
    zones = pareto.select("zone_name", "revenue", "cum_share_pct")
    return _add_position(zones, "revenue DESC, zone_name")


def airport_value_pivot(weekend_nights: DataFrame) -> DataFrame:
    """Pivot the average total amount of weekend-night airport trips by hour and day."""
    day_exprs = {
        day.lower(): f"max(avg_total) FILTER (WHERE day_of_week_name = '{day}')"
        for day in ("Saturday", "Sunday")
    }
    return aggregate(weekend_nights.groupBy("hour"), **day_exprs).orderBy("hour")


def borough_change(half_month_change: DataFrame, boroughs: Sequence[str]) -> DataFrame:
    """Return the given boroughs' non-null half-month changes with a zero-based rank (``place``)."""
    selected = half_month_change.filter(half_month_change.borough.isin(list(boroughs)))
    changes = selected.select("borough", "pct_change_h2_vs_h1").dropna()
    return _add_position(changes, "pct_change_h2_vs_h1 DESC, borough")


@dataclass(frozen=True)
class Chart:
    """A chart dataset definition: source report, transformation, plotted columns and sort order."""

    name: str
    report: str
    needs: tuple[str, ...]
    shape: Callable[[DataFrame], DataFrame]
    label: str
    series: tuple[str, ...]
    order_by: str

    def points(self, report: DataFrame) -> DataFrame:
        """Unpivot chart data to one ``POINT_SCHEMA`` row per label and series, skipping nulls."""
        chart_df = self.shape(report).dropna(how="all", subset=self.series)
        stack_args = ", ".join(
            f"'{s}', CAST({s} AS DECIMAL(26,6))" for s in self.series
        )
        return (
            _add_position(chart_df, self.order_by)
            .selectExpr(
                "*", f"stack({len(self.series)}, {stack_args}) AS (series, amount)"
            )
            .filter("amount IS NOT NULL")
            .selectExpr(
                f"'{self.name}' AS dataset",
                f"STRING({self.label}) AS label",
                "series",
                "place",
                "amount",
            )
        )


def dashboard_charts(borough: str, compared_boroughs: Sequence[str]) -> list[Chart]:
    """Define the eight charts, using the given boroughs for the payment split and change charts."""
    return [
        Chart(
            "kpi_summary",
            report="daily_revenue_rollup",
            needs=("full_date", "trips", "revenue"),
            shape=kpi_summary,
            label="'all'",
            series=("trips", "revenue", "avg_value"),
            order_by="trips",
        ),
        Chart(
            "revenue_by_day",
            report="daily_revenue_rollup",
            needs=("full_date", "revenue"),
            shape=revenue_by_day,
            label="full_date",
            series=("revenue",),
            order_by="full_date",
        ),
        Chart(
            "trips_by_hour",
            report="busiest_hours",
            needs=("hour", "trips"),
            shape=trips_by_hour,
            label="hour",
            series=("trips",),
            order_by="hour",
        ),
        Chart(
            "avg_value_by_hour",
            report="busiest_hours",
            needs=("hour", "avg_total"),
            shape=avg_value_by_hour,
            label="hour",
            series=("avg_total",),
            order_by="hour",
        ),
        Chart(
            "payment_split",
            report="payment_mix",
            needs=("borough", "trips_cash", "trips_card", "trips_total"),
            shape=partial(payment_split, boroughs=[borough]),
            label="borough",
            series=("cash_pct", "card_pct"),
            order_by="borough",
        ),
        Chart(
            "revenue_concentration",
            report="revenue_pareto",
            needs=("zone_name", "revenue", "cum_share_pct"),
            shape=revenue_concentration,
            label="zone_name",
            series=("revenue", "cum_share_pct"),
            order_by="place",
        ),
        Chart(
            "airport_value_pivot",
            report="airport_weekend_nights",
            needs=("day_of_week_name", "hour", "avg_total"),
            shape=airport_value_pivot,
            label="hour",
            series=("saturday", "sunday"),
            order_by="hour",
        ),
        Chart(
            "borough_change",
            report="half_month_change",
            needs=("borough", "pct_change_h2_vs_h1"),
            shape=partial(borough_change, boroughs=compared_boroughs),
            label="borough",
            series=("pct_change_h2_vs_h1",),
            order_by="place",
        ),
    ]


def publish_dashboard(
    spark: SparkSession,
    results_path: str,
    output_folder: str,
    borough: str,
    compared_boroughs: Sequence[str],
) -> DataFrame:
    """Write each dataset as Parquet to ``output_folder/<name>`` and return all data points.

    Each dataset is written to a temporary path and renamed once complete. Reruns skip datasets
    that already exist, so each period needs its own output folder.
    """
    snapshot = TableStore(spark, results_path).snapshot()
    folder = Folder(spark, output_folder)
    charts = dashboard_charts(borough, compared_boroughs)
    pending = [chart for chart in charts if not folder.holds(chart.name)]
    sources = {chart.name: _read_source_report(snapshot, chart) for chart in pending}

    def publish(chart: Chart) -> None:
        temp_name = folder.unfinished_name()
        chart.points(sources[chart.name]).write.parquet(f"{folder.path}/{temp_name}")
        folder.finish(temp_name, chart.name)

    run_concurrently(spark, {chart.name: partial(publish, chart) for chart in pending})
    log.info(
        "Wrote %d of the %d datasets to %s", len(pending), len(charts), folder.path
    )
    return spark.read.schema(POINT_SCHEMA).parquet(
        *(f"{folder.path}/{c.name}" for c in charts)
    )


def _read_source_report(snapshot: Snapshot, chart: Chart) -> DataFrame:
    if Table(chart.report) not in snapshot:
        raise MissingReportError(
            f"{chart.name} needs the report {chart.report}, which is not saved at {snapshot.path}"
        )
    report = snapshot.read(Table(chart.report))
    if missing := [column for column in chart.needs if column not in report.columns]:
        raise MissingReportError(
            f"{chart.name} needs the columns {', '.join(missing)} in the report {chart.report}"
        )
    return report


def _add_position(chart_df: DataFrame, order_by: str) -> DataFrame:
    """Add a zero-based ``place`` column. Chart data is small enough for an unpartitioned window."""
    return with_sql_columns(
        chart_df, place=f"row_number() OVER (ORDER BY {order_by}) - 1"
    )
