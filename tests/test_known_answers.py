"""Test warehouse tables and reports against hand-calculated results for ten trips."""

from __future__ import annotations

import zlib
from datetime import date
from decimal import Decimal as D

import pytest

from tests.support import df_from_records, df_from_tuples, make_trip, collect_tuples
from tripmart.period import Period
from tripmart.reporting import dashboard, reports, suite
from tripmart.schemas import AMOUNT_COLUMNS, LOCATION_ID_COLUMNS, TAXI_ZONES, to_ddl
from tripmart.sources.store import Table, TableStore
from tripmart.warehouse import load, model
from tripmart.warehouse.prepare import repair_zones
from tripmart.warehouse.staging import stage_trips
from tripmart.warehouse.star import Warehouse

JULY = Period.month(2025, 7)
CENTRE = ("Corvane", "Old Market", "Core Zone")
SETTINGS = suite.ReportSettings(JULY, "CORVANE", date(2025, 7, 10), CENTRE)

ZONES = [
    (1, "Vennox", "Vennox Airport", "Vennox"),
    (2, "Quellhaven", "Reed Flats", "Outer Zone"),
    (3, "Quellhaven", "Reed Flats", "Outer Zone"),
    (4, "Quellhaven", "Halvermere Airport", "Airports"),
    (5, *CENTRE),
    (6, "Unknown", "n/a", "n/a"),
    (7, "n/a", "Outside of City", "n/a"),
]
CODES = (
    "vendorid",
    "passenger_count",
    "ratecodeid",
    *LOCATION_ID_COLUMNS,
    "payment_type",
)
# (pickup time, duration in seconds, distance in miles, values for CODES)
TRIPS = [
    ("2025-07-10 08:40:00", 1953, 9.95, (2, 1, 1, 5, 4, 1)),
    ("2025-07-10 08:50:00", 600, 1, (2, 2, 1, 5, 2, 2)),
    ("2025-07-10 09:00:30", 1200, 4, (2, 3, 3, 5, 1, 1)),
    ("2025-07-10 09:05:10", 30, 0, (2, 5, 1, 5, 5, 3)),
    ("2025-07-12 23:50:00", 1800, 18, (1, 0, 2, 4, 5, 1)),
    ("2025-07-21 18:00:05", 45, 0.1, (7, 4, 99, 6, 7, 4)),
    ("2025-07-22 17:00:00", 1800, 5, (6, 1, None, 3, 999, 9)),
    ("2025-07-23 10:00:00", 600, 2, (2, None, None, 5, 5, 0)),
    ("2025-07-24 10:00:00", 0, 2, (7, 1, 1, 5, 5, 1)),
    ("2025-06-30 23:55:00", 600, 2, (2, 1, 1, 5, 5, 1)),
]
# The ten amounts for each trip, in AMOUNT_COLUMNS order.
BILLS = [
    (50, 1, 0.5, 10, 6.94, 1, 72.69, 2.5, 0, 0.75),
    (10, 0, 0.5, 0, 0, 1, 11.5, None, None, None),
    (20, 0, 0.5, 4, 0, 1, 28, 2.5, 0, 0),
    (3, 0, 0.5, 0, 0, 1, 4.5, 0, 0, 0),
    (70, 0, 0.5, 15, 0, 1, 91.5, 2.5, 1.75, 0.75),
    (-3, 0, -0.5, 0, 0, -1, -7, -2.5, 0, 0),
    (25, 0, 0.5, 0, 0, 1, 26.5, 0, 0, 0),
    (12, 0, 0.5, 0, 0, 1, 13.5, None, None, 0),
    (12, 0, 0.5, 0, 0, 1, 13.5, 0, 0, 0),
    (12, 0, 0.5, 2, 0, 1, 15.5, 0, 0, 0),
]


@pytest.fixture(scope="module")
def warehouse(spark, tmp_path_factory) -> Warehouse:
    records = [
        make_trip(n, pickup, seconds, trip_distance=miles)
        | dict(zip((*CODES, *AMOUNT_COLUMNS), (*codes, *BILLS[n - 1])))
        for n, (pickup, seconds, miles, codes) in enumerate(TRIPS, 1)
    ]
    records[2]["store_and_fwd_flag"] = "Y"
    zones_df = repair_zones(df_from_tuples(spark, to_ddl(TAXI_ZONES), ZONES))
    store = TableStore(spark, str(tmp_path_factory.mktemp("warehouse")))
    load.load_warehouse(store, stage_trips(df_from_records(spark, records), zones_df))
    return Warehouse(store.snapshot())


@pytest.fixture(scope="module")
def results(spark, warehouse, tmp_path_factory) -> TableStore:
    store = TableStore(spark, str(tmp_path_factory.mktemp("reports")))
    assert (
        suite.run_report_suite(spark, warehouse.snapshot.path, store.path, SETTINGS)
        == {}
    )
    return store


def format_rows(df, *columns) -> list[str]:
    return [" ".join(map(str, row)) for row in collect_tuples(df, *columns)]


def test_table_row_counts(warehouse):
    row_counts = dict(collect_tuples(warehouse.summary(), "table_name", "row_count"))
    assert [row_counts[table.name] for table in model.TABLES] == [
        8,
        23,
        1440,
        4,
        6,
        5,
        5,
        5,
        4,
        8,
        5,
    ]
    assert warehouse.snapshot.properties["load"]["row_counts"] == row_counts


def test_trip_measures(warehouse):
    staged_df = warehouse.read("stg_trip").orderBy("trip_id")
    derived_columns = (*model.MEASURES, "passenger_group_code", "is_airport_trip")
    assert format_rows(staged_df, "trip_id", *derived_columns) == [
        "1 32.55 18.341 12.69 62.69 P1 False",
        "2 10.00 6.000 1.50 11.50 P2 False",
        "3 20.00 12.000 4.00 24.00 P3_4 False",
        "4 0.50 0.000 1.50 4.50 P5plus False",
        "5 30.00 36.000 6.50 76.50 UNK True",
        "6 0.75 8.000 -4.00 -7.00 P3_4 False",
        "7 30.00 10.000 1.50 26.50 P1 False",
        "10 10.00 12.000 1.50 13.50 P1 False",
    ]


def test_single_airport_fee_flags_pickup_and_dropoff_locations(warehouse):
    centre_df = warehouse.read("dim_location").filter("zone_name = 'Old Market'")
    checksum = zlib.crc32("|".join(CENTRE).encode())
    assert collect_tuples(centre_df, "location_id", "is_airport", "is_cbd") == [
        (checksum, True, True)
    ]


def test_dropoff_minute_is_excluded_from_peaks_and_included_in_open_counts(warehouse):
    daily_df = warehouse.labelled_cells(warehouse.read(model.FACT_DAILY)).orderBy(
        "date_key"
    )
    assert format_rows(
        daily_df, "date_key", "pu_zone", "total_total_amount", *daily_df.columns[-3:]
    ) == [
        "20250630 Old Market 15.50 1 0 0",
        "20250710 Old Market 116.69 2 3 0",
        "20250712 Halvermere Airport 91.50 1 0 0",
        "20250721 Unknown -7.00 0 0 1",
        "20250722 Reed Flats 26.50 1 0 0",
    ]


@pytest.mark.parametrize(
    ("report", "lines"),
    {
        "daily_revenue_rollup": [
            "None 7 227.69",
            "2025-07-10 4 116.69",
            "2025-07-12 1 91.50",
            "2025-07-21 1 -7.00",
            "2025-07-22 1 26.50",
        ],
        "busiest_hours": ["8 2 42.095000", "9 2 16.250000"],
        "airport_weekend_nights": ["Saturday 23 1 18.0000000 91.500000"],
        "payment_mix": ["Corvane 1 2 4", "Quellhaven 0 1 2", "Unknown 0 0 1"],
        "revenue_pareto": ["Old Market 116.69 51.25 51.25"],
        "reconcile_facts": ["4 0 0 0 0 0"],
        "half_month_change": [
            "Quellhaven 91.50 26.50 -65.00 -71.04",
            "Corvane 116.69 None None None",
            "Unknown None -7.00 None None",
        ],
    }.items(),
)
def test_saved_reports(results, report, lines):
    assert format_rows(results.read(Table(report))) == lines


def test_drills_through_top_day_zone_by_key(warehouse, results):
    top_row = results.read(Table("top_day_zones")).first()
    trips_df = warehouse.trips(JULY, model.VENDOR, model.PAYMENT_TYPE)
    detail_df = reports.trip_drill_through(
        trips_df, top_row.full_date, top_row.pickup_location_key
    )

    assert format_rows(detail_df, "trip_id") == ["1", "3", "2", "4"]
    assert collect_tuples(detail_df) == collect_tuples(
        results.read(Table("trip_drill_through"))
    )


def test_reconciliation_detects_each_mismatch_type(warehouse):
    daily_df = warehouse.daily_cells(JULY)
    corrupted_df = daily_df.filter("date_key <> 20250722").selectExpr(
        "IF(date_key = 20250721, 20250720, date_key) AS date_key",
        "vendor_key",
        "pickup_location_key",
        "trips_count + INT(date_key = 20250710) AS trips_count",
        "IF(date_key IN (20250712, 20250721), 0, total_total_amount) AS total_total_amount",
    )
    assert collect_tuples(
        reports.reconcile_facts(warehouse.trips(JULY), corrupted_df)
    ) == [(5, 2, 1, 4, 3, 5)]


def test_sql_binds_named_and_positional_parameters(warehouse):
    statement = (
        "SELECT trip_id FROM fact_trip JOIN dim_location ON location_key = pickup_location_key"
        " WHERE zone_name = {} AND pickup_month = {} AND trip_distance >= {} ORDER BY 1 ; ;\n"
    )
    params = {"z": CENTRE[1], "m": 202507, "d": 1.5}
    result_df = warehouse.sql(statement.format(":z", ":m", ":d"), params)
    assert collect_tuples(result_df) == [(1,), (3,)]
    assert collect_tuples(
        warehouse.sql(statement.format(*"???"), [CENTRE[1], 202506, 0.0])
    ) == [(10,)]
    # A synthetic SQL injection payload must be bound as a plain value.
    assert (
        collect_tuples(
            warehouse.sql(statement.format(*"???"), ["x' OR true --", 202507, 0.0])
        )
        == []
    )


def test_report_failure_is_recorded_without_blocking_other_reports(warehouse, store):
    report_builders = dict(suite.standard_reports(warehouse, SETTINGS))
    suite.save_reports(store, {"payment_mix": report_builders["payment_mix"]})
    report_builders["payment_mix"] = lambda: warehouse.trips(JULY).selectExpr(
        "INT(raise_error('no luck'))"
    )

    failures = suite.save_reports(store, report_builders)

    assert list(failures) == ["payment_mix"] and "no luck" in failures["payment_mix"]
    totals = {
        name: values
        for name, *values in collect_tuples(suite.control_totals(store.snapshot()))
    }
    assert totals["payment_mix"] == [None, None]
    assert totals["daily_revenue_rollup"] == [5, D("455.38")]


def test_kpi_summary_does_not_require_grand_total_row(results):
    rollup_df = results.read(Table("daily_revenue_rollup"))
    for df in (rollup_df, rollup_df.dropna()):
        assert format_rows(dashboard.kpi_summary(df)) == ["7 227.69 32.53"]


def test_dashboard_rerun_writes_only_missing_datasets(
    spark, results, tmp_path, monkeypatch
):
    def publish():
        return dashboard.publish_dashboard(
            spark, results.path, str(tmp_path), "x", ["Quellhaven"]
        )

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(dashboard, "trips_by_hour", lambda report: 1 / 0)
        publish()
    existing_files = set(tmp_path.glob("*/*.parquet"))
    points_df = publish()

    assert {
        file.parent.name for file in set(tmp_path.glob("*/*.parquet")) - existing_files
    } == {"trips_by_hour"}
    assert points_df.select("dataset").distinct().count() == 8
    assert sorted(
        format_rows(points_df.filter("dataset = 'payment_split'"), "label", "amount")
    ) == [
        "Corvane 33.300000",
        "Corvane 66.700000",
    ]


def test_dashboard_error_identifies_missing_report_or_columns(
    spark, results, store, tmp_path
):
    rollup_table = Table("daily_revenue_rollup")
    args = (spark, store.path, str(tmp_path / "charts"), "Corvane", ["Corvane"])

    with pytest.raises(
        dashboard.MissingReportError, match="report daily_revenue_rollup"
    ):
        dashboard.publish_dashboard(*args)
    store.save(rollup_table, results.read(rollup_table).drop("revenue"))
    with pytest.raises(dashboard.MissingReportError, match="columns revenue"):
        dashboard.publish_dashboard(*args)
    assert not (tmp_path / "charts").exists()
