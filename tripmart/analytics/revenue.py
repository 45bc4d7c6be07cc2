"""Revenue analytics by location, time period, vendor and payment type."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from tripmart.functions import clock, labels, numbers
from tripmart.functions.numbers import MONEY_SUM, exact_sum, sum_of_sums, sum_or_zero
from tripmart.functions.sql import aggregate, with_sql_columns
from tripmart.operators.ranking import top_per_group
from tripmart.operators.series import fill_series
from tripmart.period import Period
from tripmart.schemas import PICKUP_LABELS, SURCHARGE_COLUMNS
from tripmart.warehouse.staging import (
    filter_by_pickup_period,
    stage_pickups,
    valid_trips,
)


def revenue_cube(staged_df: DataFrame) -> DataFrame:
    """Cube trips, revenue, tips and active days by month, borough, vendor and payment type.

    Rolled-up dimensions are null in subtotal rows. Trips are pre-aggregated by day, so the cube
    expands daily rows rather than individual trips into its sixteen grouping sets.
    """
    dimensions = ("borough", "vendor_name", "payment_type_desc")
    daily_df = aggregate(
        with_sql_columns(staged_df, borough="pu_borough").groupBy(
            "pickup_date_key", *dimensions
        ),
        trips="count(*)",
        revenue=exact_sum("total_amount"),
        tips=exact_sum("tip_amount"),
    )
    with_month_df = with_sql_columns(
        daily_df, pickup_month=clock.month_label(clock.date_from_key("pickup_date_key"))
    )
    return aggregate(
        with_month_df.cube("pickup_month", *dimensions),
        trips="sum(trips)",
        revenue=sum_of_sums("revenue"),
        tips=sum_of_sums("tips"),
        active_days="count(DISTINCT pickup_date_key)",
    )


def daily_fact_rollup(daily_fact_df: DataFrame) -> DataFrame:
    """Roll up the daily fact table to month, quarter, year and grand total.

    Totals are additive. Open-trip counts are semi-additive snapshots: summed within a day and
    averaged across days. Cells peak at different times, so only the maximum peak is reported.
    """
    daily_df = aggregate(
        daily_fact_df.groupBy("date_key"),
        trips="sum(trips_count)",
        revenue="sum(total_total_amount)",
        open_morning="sum(open_trips_at_peak_hour_morning)",
        open_night="sum(open_trips_at_peak_hour_night)",
        peak="max(max_simultaneous_trips)",
    )
    date_expr = clock.date_from_key("date_key")
    levels = {unit: f"{unit}({date_expr})" for unit in ("year", "quarter", "month")}
    return aggregate(
        with_sql_columns(daily_df, **levels).rollup(*levels),
        active_days="count(*)",
        trips="sum(trips)",
        revenue=sum_of_sums("revenue"),
        avg_open_morning="avg(open_morning)",
        avg_open_night="avg(open_night)",
        highest_cell_peak="max(peak)",
    )


def drill_through_all_cells(staged_df: DataFrame, k: int = 50) -> DataFrame:
    """Return the ``k`` most expensive trips per day and location, with the full group's totals."""
    group_cols = ["pickup_date_key", *PICKUP_LABELS]
    trips_df = staged_df.select("trip_id", *group_cols, "total_amount")
    totals_df = aggregate(
        trips_df.groupBy(*group_cols),
        group_trips="count(*)",
        group_revenue=exact_sum("total_amount"),
    )
    return (
        top_per_group(trips_df, group_cols, "total_amount DESC, trip_id", k)
        .join(totals_df, group_cols)
        .select(
            "trip_id",
            *group_cols,
            "place",
            "total_amount",
            "group_trips",
            "group_revenue",
        )
    )


def tip_profile(raw_df: DataFrame) -> DataFrame:
    """Aggregate card tips by passenger group, time bucket and weekend flag.

    Cash tips are not recorded. ``tip_rate`` is a ratio of sums, so it is not skewed by small
    fares with large tips.
    """
    card_trips_df = valid_trips(raw_df, "tip_amount", "total_amount").filter(
        f"payment_type = {labels.CARD} AND tip_amount >= 0 AND tip_amount < total_amount"
    )
    group_exprs = {
        "passenger_group_code": labels.passenger_group("passenger_count"),
        "time_bucket": clock.time_bucket("pickup_hour"),
        "is_weekend": clock.is_weekend("pickup_date"),
    }
    profile_df = aggregate(
        with_sql_columns(card_trips_df, **group_exprs).groupBy(*group_exprs),
        trips="count(*)",
        tipped_trips="count_if(tip_amount > 0)",
        tips=exact_sum("tip_amount"),
        net_amount=exact_sum("total_amount - tip_amount"),
    )
    return with_sql_columns(profile_df, tip_rate="DOUBLE(tips) / DOUBLE(net_amount)")


def surcharge_breakdown(raw_df: DataFrame) -> DataFrame:
    """Sum the collected and refunded amounts of each tax, toll and fee by vendor and month."""
    components = (f"""named_struct(
            'component', '{name}',
            'charged_trips', count_if({name} > 0),
            'collected', {sum_or_zero(f'IF({name} > 0, {name}, NULL)')},
            'refunded', {sum_or_zero(f'IF({name} < 0, -{name}, NULL)')}
        )""" for name in SURCHARGE_COLUMNS)
    trips_df = with_sql_columns(
        valid_trips(raw_df, *SURCHARGE_COLUMNS), month="trunc(pickup_date, 'month')"
    )
    monthly_df = aggregate(
        trips_df.groupBy("month", "vendorid"), parts=f"array({', '.join(components)})"
    )
    return with_sql_columns(
        monthly_df.selectExpr(
            f"{clock.month_label('month')} AS pickup_month", "vendorid", "inline(parts)"
        ),
        net_amount=f"CAST(collected - refunded AS {MONEY_SUM})",
    )


def zone_revenue_trend(raw_df: DataFrame, period: Period) -> DataFrame:
    """Return gap-filled daily revenue per zone, with 7-day sum, week-over-week change and rank."""
    trips_df = valid_trips(
        filter_by_pickup_period(raw_df, period), "total_amount"
    ).dropna(subset="pulocationid")
    daily_df = aggregate(
        with_sql_columns(
            trips_df, midnight=clock.floor_to("pickup_second", clock.DAY)
        ).groupBy("pulocationid", "midnight"),
        trips="count(*)",
        revenue=exact_sum("total_amount"),
    )
    filled_df = fill_series(
        daily_df, ["pulocationid"], "midnight", period.every(clock.DAY)
    )
    zone_window = "PARTITION BY pulocationid ORDER BY midnight"
    rolling_sum = f"sum(revenue) OVER ({zone_window} ROWS 6 PRECEDING)"
    return filled_df.selectExpr(
        "pulocationid",
        f"{clock.date_from_seconds('midnight')} AS full_date",
        "trips",
        "revenue",
        f"CAST(IF(row_number() OVER ({zone_window}) < 7, NULL, {rolling_sum}) AS {MONEY_SUM}) AS revenue_7d",
        f"CAST(revenue - lag(revenue, 7) OVER ({zone_window}) AS {MONEY_SUM}) AS week_change",
        "rank() OVER (PARTITION BY midnight ORDER BY revenue DESC) AS day_rank",
    )


def year_over_year_change(
    raw_df: DataFrame, zones_df: DataFrame, year: int
) -> DataFrame:
    """Compare each borough's monthly trips and revenue in ``year`` with the prior year."""
    both_years = Period(date(year - 1, 1, 1), date(year, 12, 31))
    trips_df = with_sql_columns(
        stage_pickups(filter_by_pickup_period(raw_df, both_years), zones_df),
        borough="pu_borough",
        month="INT(pickup_date_key div 100 % 100)",
        is_prior=f"pickup_date_key div 10000 < {year}",
    )
    monthly_df = aggregate(
        trips_df.groupBy("borough", "month"),
        trips="count_if(NOT is_prior)",
        prior_trips="count_if(is_prior)",
        revenue=exact_sum("IF(is_prior, NULL, total_amount)"),
        prior_revenue=exact_sum("IF(is_prior, total_amount, NULL)"),
    )
    return with_sql_columns(
        monthly_df,
        pct_change=numbers.percent("revenue - prior_revenue", "prior_revenue"),
    )
