"""Test settlement, revenue revisions and the delivery audit against hand-computed results."""

from __future__ import annotations

from datetime import date, timedelta

import pytest

from tests.support import (
    NOON,
    make_correction,
    df_from_records,
    make_trip,
    collect_tuples,
)
from tripmart.period import Period
from tripmart.schemas import (
    PROCESSED_FIELDS,
    PROCESSED_LINES,
    RAW_TRIPS,
    TRIP_CORRECTIONS,
)
from tripmart.sources.trips import read_trips
from tripmart.warehouse import settlement
from tripmart.warehouse.delivery_audit import FINDINGS, audit_deliveries
from tripmart.warehouse.revisions import (
    REVENUE_REVISIONS,
    get_revenue_as_of,
    revenue_revisions,
)


def july_date(day: int) -> date:
    return date(2025, 7, day)


def test_settlement_applies_each_rule_to_remaining_trips(spark, store, monkeypatch):
    raw_trips = [
        make_trip(1, total_amount=7.0),
        make_trip(2, passenger_count=None),
        make_trip(3),
        make_trip(4, NOON + timedelta(seconds=50)),
        make_trip(5, NOON + timedelta(seconds=100)),
        make_trip(6, total_amount=-10.0),
        make_trip(7, total_amount=-10.0),
        make_trip(8, total_amount=-7.0),
        make_trip(9, seconds=0, total_amount=None),
    ]
    corrections = [
        make_correction(1, {"trip_id": 1}, kind="delete"),
        make_correction(2, {"trip_id": 99}, kind="delete"),
        *[make_correction(3, make_trip(9, total_amount=1e9))] * 2,
        make_correction(4, make_trip(10, total_amount=20.005), hour=24 * 30),
    ]
    inputs = df_from_records(spark, raw_trips), df_from_records(
        spark, corrections, TRIP_CORRECTIONS
    )

    totals = settlement.settle_trips(store, *inputs)

    outcomes = sorted(collect_tuples(settlement.ledger(store.snapshot())))
    assert [(*row, total and float(total)) for _, *row, total in outcomes] == [
        ("withdrawn", None, 7),
        ("rejected", None, 10),
        ("reversed", 6, 10),
        ("duplicate", 3, 10),
        ("duplicate", 3, 10),
        ("reversed", 3, -10),
        ("duplicate", 6, -10),
        ("open_refund", None, -7),
        ("settled", None, None),
        ("settled", None, 20.01),
    ]
    assert {("reversed", 2, 0), ("duplicate", 3, 10)} < set(collect_tuples(totals))
    settled_trips = read_trips(spark, settlement.get_settled_folder(store))
    assert dict(settled_trips.dtypes) == RAW_TRIPS
    month_by_trip = dict(collect_tuples(settled_trips, "trip_id", "file_month"))
    assert month_by_trip == {8: "2025-07", 9: "2025-07", 10: "2025-08"}

    # A rerun that fails after writing its trips must not publish any of them.
    monkeypatch.setattr(settlement, "ledger", lambda _: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        settlement.settle_trips(store, *inputs, max_drift=0)
    assert store.version == 1 and store.read(settlement.SETTLED_TRIPS).count() == 3


def test_revenue_revisions_support_point_in_time_queries(spark, store):
    raw_trips = [
        make_trip(1),
        make_trip(2, total_amount=5.0, received_at=NOON + timedelta(days=2)),
        make_trip(3, total_amount=99.0, received_at=NOON + timedelta(days=9)),
    ]
    corrections = [
        make_correction(1, make_trip(3, total_amount=1.0), hour=24 * 3),
        make_correction(2, {"trip_id": 1}, hour=24 * 4, kind="delete"),
        make_correction(3, make_trip(1), hour=24 * 4),
        make_correction(4, make_trip(1, NOON + timedelta(days=1)), hour=24 * 5),
        make_correction(5, {"trip_id": 1}, hour=24 * 6, kind="delete"),
        make_correction(6, make_trip(1), hour=24 * 7, kind="unheard of"),
    ]

    revisions = revenue_revisions(
        df_from_records(spark, raw_trips),
        df_from_records(spark, corrections, TRIP_CORRECTIONS),
    )

    assert sorted(collect_tuples(store.save(REVENUE_REVISIONS, revisions))) == [
        (july_date(10), july_date(10), july_date(12), 1, 10, 1, 10),
        (july_date(10), july_date(12), july_date(13), 2, 15, 1, 5),
        (july_date(10), july_date(13), july_date(15), 3, 16, 1, 1),
        (july_date(10), july_date(15), None, 2, 6, -1, -10),
        (july_date(11), july_date(15), july_date(16), 1, 10, 1, 10),
        (july_date(11), july_date(16), None, 0, 0, -1, -10),
    ]
    month = Period.month(2025, 7)
    assert [
        collect_tuples(get_revenue_as_of(store, month, july_date(n)))
        for n in (9, 14, 15)
    ] == [
        [],
        [(july_date(10), 3, 16)],
        [(july_date(10), 2, 6), (july_date(11), 1, 10)],
    ]


def test_delivery_audit_reports_findings_and_per_file_counts(spark, store):
    def make_line(**fields: str) -> str:
        timestamps = dict(
            zip(PROCESSED_FIELDS[1:], ["2025-07-10 12:00:00", "2025-07-10 12:10:00"])
        )
        return ",".join(
            (timestamps | fields).get(name, "") for name in PROCESSED_FIELDS
        )

    # Deliberately corrupted test data.
    files = {
        "header": ['a "broken header'],
        "clean": [
            "",
            make_line(pu_zone=f'" {"é" * 119}, "', fare_amount=" 99999999.994\r"),
        ],
        "dirty": [
            "header",
            make_line(vendorid='stray " quote', extra="n/a"),
            make_line(tpep_dropoff_datetime="2025-07-10 12:00:00", tip_amount=" "),
            make_line(
                passenger_count="1e19",
                trip_distance="9999999.9995",
                payment_type="x" * 51,
            )
            + ",",
            "",
        ],
    }
    numbered_lines = [
        (name, *entry) for name, lines in files.items() for entry in enumerate(lines, 1)
    ]
    records = [
        dict(zip(PROCESSED_LINES, (n, *entry)))
        for n, entry in enumerate(numbered_lines)
    ]

    counts = audit_deliveries(store, df_from_records(spark, records, PROCESSED_LINES))

    assert sorted(collect_tuples(counts)) == [
        ("clean", 1, 1, 0),
        ("dirty", 4, 1, 4),
        ("header", 0, 0, 0),
    ]
    finding_columns = ("line_no", "field_name", "problem", "value_text", "is_loaded")
    assert sorted(collect_tuples(store.read(FINDINGS), *finding_columns)) == [
        (2, "line", "malformed", None, False),
        (3, "line", "time_order", None, False),
        (3, "tip_amount", "not_a_number", " ", False),
        (4, "line", "field_count", None, True),
        (4, "passenger_count", "too_large", "1e19", True),
        (4, "payment_type", "too_long", "x" * 51, True),
        (4, "trip_distance", "too_large", "9999999.9995", True),
        (5, "line", "field_count", None, False),
        (5, "tpep_dropoff_datetime", "unreadable_time", None, False),
        (5, "tpep_pickup_datetime", "unreadable_time", None, False),
    ]
