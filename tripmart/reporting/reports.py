"""The nine standard reports.

Each report takes one period's trips with the staging column names, so it works on both newly
staged trips and ``Warehouse.trips``. Revenue is the sum of ``total_amount``, including tips and
refunds. Dates, hours and locations refer to the pickup.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame

from tripmart.functions import clock, labels, numbers
from tripmart.functions.sql import aggregate, with_sql_columns, literal
from tripmart.operators.ranking import pareto
from tripmart.period import key_of
from tripmart.schemas import PICKUP_LABELS, ZONE_LABELS
from tripmart.warehouse import facts

DRILL_THROUGH_MEASURES = ("trip_duration_minutes", "average_speed_mph")

_HOUR = "INT(pickup_time_key div 60)"
_REVENUE = numbers.exact_sum("total_amount")
_AVERAGE_TOTAL = numbers.mean("total_amount", numbers.MONEY)


def daily_revenue_rollup(trips_df: DataFrame) -> DataFrame:
    """Return daily trip counts and revenue, preceded by a grand total row with a null date."""
    daily_df = aggregate(
        trips_df.groupBy("pickup_date_key"), trips="count(*)", revenue=_REVENUE
    )
    with_date_df = with_sql_columns(
        daily_df, full_date=clock.date_from_key("pickup_date_key")
    )
    return aggregate(
        with_date_df.rollup("full_date"),
        trips="sum(trips)",
        revenue=numbers.sum_of_sums("revenue"),
    ).orderBy("full_date")


def busiest_hours(trips_df: DataFrame, borough: str) -> DataFrame:
    """Rank pickup hours in ``borough`` (case-insensitive) by trip count, with the average total."""
    borough_df = with_sql_columns(
        trips_df.filter(labels.is_any_of("pu_borough", borough)), hour=_HOUR
    )
    hourly_df = aggregate(
        borough_df.groupBy("hour"), trips="count(*)", avg_total=_AVERAGE_TOTAL
    )
    return hourly_df.orderBy(["trips", "hour"], ascending=[False, True])


def airport_weekend_nights(
    trips_df: DataFrame, hours: tuple[int, int] = (20, 23)
) -> DataFrame:
    """Summarize weekend airport trip counts, distances and totals for an inclusive hour range."""
    with_time_df = with_sql_columns(
        trips_df, day=clock.date_from_key("pickup_date_key"), hour=_HOUR
    )
    night_trips_df = with_time_df.filter(
        f"hour BETWEEN {hours[0]} AND {hours[1]} AND {clock.is_weekend('day')} AND is_airport_trip"
    )
    labeled_df = with_sql_columns(
        night_trips_df, day_of_week_name="IF(weekday(day) = 5, 'Saturday', 'Sunday')"
    )
    return aggregate(
        labeled_df.groupBy("day_of_week_name", "hour"),
        trips="count(*)",
        avg_miles=numbers.mean("trip_distance", numbers.MILES),
        avg_total=_AVERAGE_TOTAL,
    ).orderBy("day_of_week_name", "hour")


def payment_mix(trips_df: DataFrame) -> DataFrame:
    """Return cash and card trip counts per borough, plus the total across all payment types."""
    return aggregate(
        with_sql_columns(trips_df, borough="pu_borough").groupBy("borough"),
        trips_cash=f"count_if(payment_type_desc = '{labels.PAYMENT_TYPES[labels.CASH]}')",
        trips_card=f"count_if(payment_type_desc = '{labels.PAYMENT_TYPES[labels.CARD]}')",
        trips_total="count(*)",
    ).orderBy(["trips_total", "borough"], ascending=[False, True])


def revenue_pareto(trips_df: DataFrame, share: Decimal = Decimal("0.70")) -> DataFrame:
    """Return the top zones, grouped by name only, up to a cumulative ``share`` of revenue."""
    zone_revenue_df = aggregate(
        with_sql_columns(trips_df, zone_name="pu_zone").groupBy("zone_name"),
        revenue=_REVENUE,
    )
    top_zones_df = pareto(zone_revenue_df, "zone_name", "revenue", share)
    return top_zones_df.orderBy(["revenue", "zone_name"], ascending=[False, True])


def top_day_zones(
    trips_df: DataFrame, locations_df: DataFrame, k: int = 10
) -> DataFrame:
    """Return the top ``k`` (day, location) pairs by revenue, with their drill-through keys."""
    day_zone_df = aggregate(
        trips_df.groupBy("pickup_date_key", *PICKUP_LABELS),
        trips="count(*)",
        revenue=_REVENUE,
    ).withColumnsRenamed(dict(zip(PICKUP_LABELS, ZONE_LABELS)))
    joined_df = day_zone_df.join(locations_df, list(ZONE_LABELS)).selectExpr(
        "pickup_date_key",
        f"{clock.date_from_key('pickup_date_key')} AS full_date",
        "location_key AS pickup_location_key",
        *ZONE_LABELS,
        "trips",
        "revenue",
    )
    return joined_df.orderBy(
        joined_df.revenue.desc(), "pickup_date_key", *ZONE_LABELS
    ).limit(k)


def trip_drill_through(
    trips_df: DataFrame, day: date | int, location: Sequence[str] | int, k: int = 50
) -> DataFrame:
    """Return the ``k`` most expensive trips for a given day and location.

    ``day`` is a date or a date key. ``location`` is the three zone labels or, for warehouse trips,
    a location key. Results for warehouse trips also include the vendor and payment type keys.
    """
    if isinstance(location, int):
        filters = {"pickup_location_key": location}
    else:
        filters = dict(zip(PICKUP_LABELS, location, strict=True))
    filters["pickup_date_key"] = key_of(day)
    return (
        trips_df.filter(
            " AND ".join(
                f"{name} = {literal(value)}" for name, value in filters.items()
            )
        )
        .select(
            "trip_id",
            "trip_distance",
            *DRILL_THROUGH_MEASURES,
            "total_amount",
            "tip_amount",
            "vendor_name",
            "payment_type_desc",
            *(
                key
                for key in ("vendor_key", "payment_type_key")
                if key in trips_df.columns
            ),
        )
        .orderBy(["total_amount", "trip_id"], ascending=[False, True])
        .limit(k)
    )


def reconcile_facts(
    trips_df: DataFrame,
    daily_fact_df: DataFrame,
    key_columns: Sequence[str] = facts.CELL_KEY_COLUMNS,
    by: Sequence[str] = (),
) -> DataFrame:
    """Count mismatched cells between the daily fact and trips, optionally grouped ``by`` cell keys.

    A cell missing from either side is treated as having 0 trips and a total of 0 on that side.
    """

    def prefix_measures(cells_df: DataFrame, prefix: str) -> DataFrame:
        return cells_df.selectExpr(
            *key_columns,
            f"trips_count AS {prefix}_trips",
            f"total_total_amount AS {prefix}_total",
        )

    checks = {
        "missing_in_daily_fact": "stored_trips IS NULL",
        "missing_in_fact_trip": "true_trips IS NULL",
        "cells_with_trip_difference": "nvl(true_trips, 0) <> nvl(stored_trips, 0)",
        "cells_with_total_difference": "nvl(true_total, 0) <> nvl(stored_total, 0)",
    }
    checks["cells_with_any_difference"] = " OR ".join(checks.values())
    expected_df = prefix_measures(facts.daily_totals(trips_df, key_columns), "true")
    return aggregate(
        expected_df.join(
            prefix_measures(daily_fact_df, "stored"), list(key_columns), "full"
        ).groupBy(*by),
        compared_cells="count(*)",
        **{name: f"sum(INT({condition}))" for name, condition in checks.items()},
    )


def half_month_change(trips_df: DataFrame, split_day: int = 15) -> DataFrame:
    """Compare each borough's revenue through ``split_day`` and after it, highest growth first.

    Revenue is not normalized by the number of days in each half. A half with no trips is null.
    """
    day_of_month = "pickup_date_key % 100"
    half_month_df = aggregate(
        with_sql_columns(trips_df, borough="pu_borough").groupBy("borough"),
        rev_h1=numbers.exact_sum(
            f"IF({day_of_month} <= {split_day}, total_amount, NULL)"
        ),
        rev_h2=numbers.exact_sum(
            f"IF({day_of_month} > {split_day}, total_amount, NULL)"
        ),
    )
    return with_sql_columns(
        half_month_df,
        diff_rev=f"CAST(rev_h2 - rev_h1 AS {numbers.MONEY_SUM})",
        pct_change_h2_vs_h1=numbers.percent("rev_h2 - rev_h1", "rev_h1"),
    ).orderBy(["pct_change_h2_vs_h1", "borough"], ascending=[False, True])
