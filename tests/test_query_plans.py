"""Tests for the physical plan properties that queries need to scale to large inputs."""

from __future__ import annotations

import re
from datetime import date

import pytest

from tripmart.period import Period
from tripmart.plans import named_queries
from tripmart.reporting.suite import ReportSettings, run_chosen_reports
from tripmart.runtime import materialize, session_setting
from tripmart.sources.deliveries import read_line_table
from tripmart.warehouse import dimensions, facts, load, model, staging
from tripmart.warehouse.star import Warehouse

QUERIES = named_queries()

# The JVM interprets methods above this bytecode size instead of JIT-compiling them.
JIT_METHOD_SIZE_LIMIT = 8000


@pytest.fixture
def plan_of(spark, ordinary, capsys):
    def explain(query, mode: str = "formatted") -> str:
        df = QUERIES[query](spark, ordinary.folder) if isinstance(query, str) else query
        capsys.readouterr()
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def get_scanned_columns(plan: str) -> set[str]:
    schemas = re.findall(r"ReadSchema: struct<(.*)>", plan)
    return {name for schema in schemas for name in re.findall(r"(\w+):", schema)}


def test_report_prunes_columns_and_pushes_down_filters(plan_of):
    plan = plan_of("daily_revenue_rollup")
    time_cols = {"tpep_pickup_datetime", "tpep_dropoff_datetime"}
    assert get_scanned_columns(plan) == {*time_cols, "passenger_count", "total_amount"}
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(tpep_pickup_datetime", plan)


@pytest.mark.parametrize(
    "query",
    ["decode_trip_codes", "read_trip_history", "read_processed_csv", "trip_measures"],
)
def test_row_level_transforms_avoid_shuffles_and_python_udfs(plan_of, query):
    assert not re.search(r"\bExchange|Python|Pandas", plan_of(query))


@pytest.mark.parametrize(
    "query",
    [
        "concurrent_trips_at_pickup",
        "next_pickup_wait",
        "speed_percentiles",
        "fleet_concurrency",
        "daily_fact_rollup",
        "zone_revenue_trend",
        "demand_surges",
        "route_matrix",
    ],
)
def test_queries_aggregate_before_windows_and_avoid_cross_joins(
    plan_of, monkeypatch, query
):
    # Disable materialization so the overlap timeline appears in the plan.
    monkeypatch.setattr("tripmart.operators.intervals.materialize", lambda df: df)
    plan = plan_of(query, "simple")
    assert not re.search("Cartesian|NestedLoop|SinglePartition|Python", plan)
    for window_subplan in plan.split("Window [")[1:]:
        above_scan, scan_marker, _ = window_subplan.partition("FileScan")
        assert not scan_marker or "partial_" in above_scan


def test_drill_through_applies_top_n_before_shuffle(plan_of):
    assert re.search(
        r"WindowGroupLimit .* Partial", plan_of("drill_through_all_cells", "simple")
    )


def test_csv_line_is_parsed_once(spark, ordinary, plan_of):
    lines = read_line_table(spark, ordinary.path("processed_lines"))
    assert (
        plan_of(staging.stage_processed_trips(lines, keep=[])).count("from_csv(") == 1
    )


def find_trip_scans(plan: str) -> list[str]:
    return [
        node
        for node in plan.split("\n\n")
        if re.search("ReadSchema: .*tpep_pickup", node)
    ]


@pytest.mark.parametrize(
    ("query", "lower_bound"),
    [
        ("fleet_concurrency", "GreaterThan(tpep_dropoff_datetime,2025-07-01"),
        ("year_over_year_change", "GreaterThanOrEqual(tpep_pickup_datetime,2024-01-01"),
    ],
)
def test_time_range_is_pushed_down_to_every_trip_scan(plan_of, query, lower_bound):
    scans = find_trip_scans(plan_of(query))
    assert scans and all(lower_bound in scan for scan in scans)
    assert all(
        re.search(r"LessThan\w*\(tpep_pickup_datetime,2025", scan) for scan in scans
    )


def test_top_day_zones_prunes_columns_in_unbounded_scan(plan_of):
    (unbounded_scan,) = (
        s for s in find_trip_scans(plan_of("top_day_zones")) if "2025-07-01" not in s
    )
    time_cols = {"tpep_pickup_datetime", "tpep_dropoff_datetime"}
    assert get_scanned_columns(unbounded_scan) == {
        *time_cols,
        "passenger_count",
        "pulocationid",
        "dolocationid",
    }


def test_non_contiguous_pickup_day_filter_is_pushed_down(ordinary, plan_of):
    epoch_days = [
        (day - date(1970, 1, 1)).days for day in (date(2002, 1, 1), date(2025, 7, 10))
    ]
    (scan,) = find_trip_scans(
        plan_of(staging.filter_by_pickup_days(ordinary.raw(), epoch_days))
    )
    lower_bounds = re.findall(
        r"GreaterThanOrEqual\(tpep_pickup_datetime,([\d-]+)", scan
    )
    assert lower_bounds == ["2002-01-01", "2025-07-10"]


def test_daily_fact_scans_trips_once(plan_of):
    assert len(find_trip_scans(plan_of("daily_fact_rollup"))) == 1


def test_reports_prune_fact_partitions(spark, awkward, store, plan_of):
    def get_scanned_days(df) -> set[str]:
        return set(re.findall(r"pickup_day=(\d+)", " ".join(df.inputFiles())))

    load.load_trip_fact(store, awkward.staged())
    warehouse = Warehouse(store.snapshot())
    trips = warehouse.trips(Period.month(2025, 7), model.VENDOR)
    settings = ReportSettings(drill_day=20250710, drill_location=1)
    (drill_through,) = run_chosen_reports(
        spark, store.path, ["trip_drill_through"], settings
    ).values()

    assert {day[:6] for day in get_scanned_days(trips)} == {"202507"}
    assert get_scanned_days(drill_through) == {"20250710"}
    assert get_scanned_columns(plan_of(trips.select("vendor_name"))) == {
        "vendor_key",
        "vendor_name",
    }
    for condition in ("pickup_month = 202507", "pickup_date_key = 20250710"):
        plan = plan_of(warehouse.sql(f"SELECT * FROM fact_trip WHERE {condition}"))
        assert re.search(r"PartitionFilters: .*202507", plan)


def test_widest_projections_stay_under_jit_method_size_limit(
    spark, awkward, store, plan_of
):
    with store.update() as transaction:
        members = dimensions.write_dimensions(transaction, awkward.staged())
    with session_setting(spark, "spark.sql.adaptive.enabled", "false"):
        trip_fact = facts.fact_trip(awkward.staged(), members)
        staged = staging.stage_processed_trips(awkward.read("processed_trips"), keep=[])
        generated_code = plan_of(trip_fact, "codegen") + plan_of(staged, "codegen")

    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", generated_code)))
        < JIT_METHOD_SIZE_LIMIT
    )
    assert not re.search(r"\bExchange", plan_of(trip_fact))


def get_execution_memory(node) -> int:
    """Sum the peak memory, in bytes, of the sorts and hash tables in an executed plan."""
    peak_memory = node.metrics().get("peakMemory")
    children = node.children()
    child_bytes = sum(
        get_execution_memory(children.apply(i)) for i in range(children.size())
    )
    return child_bytes + (peak_memory.get().value() if peak_memory.isDefined() else 0)


@pytest.mark.parametrize(
    ("is_stored", "file_month"),
    [(False, "2025-07"), (True, "2025-07"), (True, None)],
    ids=["first month", "later month", "no month"],
)
def test_dim_location_memory_does_not_grow_with_trip_count(
    spark, awkward, store, is_stored, file_month
):
    staged = materialize(awkward.staged(measures=()))
    if is_stored:
        store.save(
            model.DIM_LOCATION, dimensions.dim_location(staged, file_month="2025-06")
        )
    context = dimensions.BuildContext(store.snapshot().get(model.DIM_LOCATION))

    def measure_memory(num_copies: int) -> int:
        trips = staged.selectExpr("*", f"explode(sequence(1, {num_copies}))")
        with session_setting(spark, "spark.sql.adaptive.enabled", "false"):
            members = dimensions.dim_location(trips, context, file_month)
            assert members.collect()
        return get_execution_memory(members._jdf.queryExecution().executedPlan())

    assert 0 < measure_memory(1000) <= measure_memory(1)
