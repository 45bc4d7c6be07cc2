"""Test boundary conditions of complex analytics rules against hand-computed results."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal as D

from tests.support import (
    NOON,
    df_from_records,
    df_from_tuples,
    make_trip,
    collect_tuples,
)
from tripmart.analytics import billing, fleet, revenue, traffic
from tripmart.period import Period
from tripmart.schemas import TAXI_ZONES, ZONE_CHANGES, to_ddl
from tripmart.warehouse.zone_history import revenue_by_zone_as_of, zone_history


def test_refunds_match_charges_one_to_one_in_order(spark):
    totals = {1: -10.0, 2: 10.0, 3: -10.0, 4: 10.004, 5: -10.0, 6: 0.0, 7: -9.99}
    records = [make_trip(n, total_amount=total) for n, total in totals.items()]
    records += [
        make_trip(8, total_amount=-10.0, vendorid=None),
        make_trip(9, NOON + timedelta(seconds=0.9), vendorid=None),
        make_trip(10, seconds=601),
    ]

    assert sorted(
        collect_tuples(billing.match_refunds(df_from_records(spark, records)))
    ) == [
        (1, 2, D("-10")),
        (3, 4, D("-10")),
        (5, None, D("-10")),
        (7, None, D("-9.99")),
        (8, 9, D("-10")),
    ]


def test_near_duplicates_match_at_60_second_gap_but_not_61(spark):
    offsets = {4: 0, 2: 60, 3: 120.9, 1: 181}
    records = [
        make_trip(n, NOON + timedelta(seconds=offset)) for n, offset in offsets.items()
    ]
    records += [
        make_trip(5, trip_distance=2.001),
        make_trip(6, vendorid=None),
        make_trip(7, vendorid=None),
    ]

    assert sorted(
        collect_tuples(billing.near_duplicate_trips(df_from_records(spark, records)))
    ) == [
        (2, 2, 3, False),
        (3, 2, 3, True),
        (4, 2, 3, True),
        (6, 6, 2, False),
        (7, 6, 2, True),
    ]


def test_fare_outliers_exclude_fares_on_iqr_fences_and_small_groups(spark):
    # Of 20 fares, Q1 (the 5th) is 10 and Q3 (the 15th) is 12, so the IQR fences are 4 and 18.
    fares = [
        3.99,
        4.0,
        9.0,
        9.0,
        10.0,
        *[11.0] * 9,
        12.0,
        13.0,
        13.0,
        13.0,
        18.0,
        18.01,
    ]
    records = [
        make_trip(n, fare_amount=fare, trip_distance=2 + n / 20)
        for n, fare in enumerate(fares)
    ]
    records += [make_trip(100 + n, trip_distance=3.0) for n in range(18)]
    records += [
        make_trip(200, trip_distance=2.9996, fare_amount=500.0),
        make_trip(201, fare_amount=0.0),
    ]

    assert sorted(
        collect_tuples(billing.fare_outliers(df_from_records(spark, records)))
    ) == [
        (0, D("3.99"), 10, 12, 20, "low"),
        (19, D("18.01"), 10, 12, 20, "high"),
    ]


def make_renamed_zone_history(spark):
    changes = [
        (1, date(2025, 7, 1), 1, "B", "Overruled", None),
        (2, date(2025, 7, 1), 1, "B", "New", None),
        (3, date(2025, 7, 5), 1, "B", "New", None),
        (4, date(2025, 7, 10), 1, "B", "Old", None),
        (5, date(2025, 7, 3), 2, "Unknown", "Added", "S"),
    ]
    zones = df_from_tuples(spark, to_ddl(TAXI_ZONES), [(1, "B", "Old", None)])
    return zone_history(zones, df_from_tuples(spark, to_ddl(ZONE_CHANGES), changes))


def test_zone_history_versions_reverted_labels_and_skips_no_op_changes(spark):
    columns = (
        "locationid",
        "version_no",
        "zone_name",
        "valid_from",
        "valid_to",
        "is_current",
    )
    assert sorted(collect_tuples(make_renamed_zone_history(spark), *columns)) == [
        (1, 1, "Old", None, date(2025, 7, 1), False),
        (1, 2, "New", date(2025, 7, 1), date(2025, 7, 10), False),
        (1, 3, "Old", date(2025, 7, 10), None, True),
        (2, 1, "Added", date(2025, 7, 3), None, True),
    ]


def test_zone_labels_apply_from_midnight_on_effective_date(spark):
    pickups = ["2025-06-30 23:59:59", "2025-07-01", "2025-07-09 23:59:59", "2025-07-10"]
    records = [
        make_trip(n, pickup, total_amount=2.0**n) for n, pickup in enumerate(pickups)
    ]
    records += [
        make_trip(8, "2025-07-02", pulocationid=2),
        make_trip(9, "2025-07-03", pulocationid=2),
    ]

    assert sorted(
        collect_tuples(
            revenue_by_zone_as_of(
                df_from_records(spark, records), make_renamed_zone_history(spark)
            )
        )
    ) == [
        ("2025-06", "B", "Old", "Unknown", 1, 1),
        ("2025-07", "B", "New", "Unknown", 2, 6),
        ("2025-07", "B", "Old", "Unknown", 1, 8),
        ("2025-07", "Unknown", "Unknown", "Unknown", 2, 20),
    ]


def test_surge_requires_five_trips_and_triple_the_four_week_average(spark):
    # Trip counts per zone: the target hour, then the same hour one to five weeks earlier.
    counts = {1: [6, 4, 0, 0, 4, 9], 2: [6, 4, 0, 1, 4, 0], 3: [5], 4: [4]}
    records = [
        make_trip(0, NOON - timedelta(weeks=weeks_ago), pulocationid=zone)
        for zone, history in counts.items()
        for weeks_ago, trip_count in enumerate(history)
        for _ in range(trip_count)
    ]

    surges = traffic.demand_surges(
        df_from_records(spark, records), Period(NOON.date(), NOON.date())
    )

    assert sorted(collect_tuples(surges)) == [
        (1, NOON, 6, 2.0, 4.0),
        (3, NOON, 5, 0.0, 5.0),
    ]


def test_rolling_revenue_starts_on_day_seven_and_week_change_on_day_eight(spark):
    daily_revenue = [
        (1, "06-30", 99.0),
        (1, "07-01", 5.0),
        (1, "07-07", 2.0),
        (1, "07-08", -1.0),
    ]
    daily_revenue += [(2, "07-07", 2.0), (3, "07-09", 99.0)]
    records = [
        make_trip(0, f"2025-{day}", pulocationid=zone, total_amount=total)
        for zone, day, total in daily_revenue
    ]

    period = Period.parse("2025-07-01..2025-07-08")
    trend = revenue.zone_revenue_trend(df_from_records(spark, records), period)

    assert trend.count() == 16
    last_days = trend.filter("full_date >= '2025-07-06'").orderBy(
        "pulocationid", "full_date"
    )
    assert collect_tuples(
        last_days, "revenue", "revenue_7d", "week_change", "day_rank"
    ) == [
        (0, None, None, 1),
        (2, 7, None, 1),
        (-1, 1, -6, 2),
        (0, None, None, 1),
        (2, 2, None, 1),
        (0, 2, 0, 1),
    ]


def test_concurrency_counts_trip_started_before_period_until_dropoff_minute(spark):
    records = [
        make_trip(1, "2025-06-29 00:02:59", seconds=2 * 86_400),
        make_trip(2, "2025-07-01 00:01:59", seconds=1),
        make_trip(3, "2025-07-01 23:59:59.5", seconds=600),
        make_trip(4, "2025-07-01 00:05:00", seconds=59, vendorid=1),
        make_trip(5, "2025-06-30 23:50:00", seconds=659, vendorid=7),
    ]

    concurrency = fleet.fleet_concurrency(
        df_from_records(spark, records), Period.parse("2025-07-01..2025-07-01")
    )

    assert concurrency.count() == 1440
    assert sorted(collect_tuples(concurrency.filter("open_trips > 0"))) == [
        (2, datetime(2025, 7, 1, 0, 0), 1),
        (2, datetime(2025, 7, 1, 0, 1), 2),
        (2, datetime(2025, 7, 1, 23, 59), 1),
    ]


def test_year_over_year_change_uses_prior_year_and_is_null_for_zero_baseline(spark):
    totals = {
        "2023-12-31 23:59:59": 99.0,
        "2024-01-01": 8.0,
        "2025-01-31 23:59:59": 7.99,
        "2024-02-29": 0.0,
        "2025-02-01": 3.0,
        "2024-03-01": 4.0,
        "2025-12-31 23:59:59.9": 5.0,
        "2026-01-01": 99.0,
    }
    raw_trips = df_from_records(
        spark,
        [make_trip(0, pickup, total_amount=total) for pickup, total in totals.items()],
    )

    yoy_change = revenue.year_over_year_change(
        raw_trips, df_from_records(spark, [], TAXI_ZONES), 2025
    )

    assert sorted(collect_tuples(yoy_change.drop("borough"))) == [
        (1, 1, 1, D("7.99"), 8, D("-0.13")),
        (2, 1, 1, 3, 0, None),
        (3, 0, 1, None, 4, None),
        (12, 1, 0, 5, None, None),
    ]
