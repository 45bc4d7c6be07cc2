"""End-to-end tests for CLI commands, chained as in typical user workflows."""

from __future__ import annotations

import json
import shlex

import pytest

from tests.support import assert_same_rows, expected_rows, collect_tuples
from tripmart.cli import main
from tripmart.sources.store import Table, TableStore
from tripmart.streaming.corrections import LATEST_CORRECTIONS
from tripmart.warehouse.corrections import read_stored_trips


@pytest.fixture
def run(awkward, tmp_path, capsys):
    """Return a CLI runner that expands ``{tmp}``, ``{data}`` and table placeholders to paths."""
    tables = ("raw_trips", "taxi_zones", "trip_corrections")
    paths = {
        "tmp": tmp_path,
        "data": awkward.folder,
        **{t: awkward.path(t) for t in tables},
    }

    def run_command(line: str, exit_code: int = 0) -> str:
        capsys.readouterr()
        assert main([arg.format(**paths) for arg in shlex.split(line)]) == exit_code
        captured = capsys.readouterr()
        return captured.err if exit_code else captured.out

    return run_command


def test_pipeline_from_raw_files_to_dashboard(spark, awkward, run, tmp_path):
    delivery = json.loads(
        run("prepare --trips {raw_trips} --zones {taxi_zones} --output {tmp}")
    )
    path = delivery["path"]
    load_result = json.loads(
        run("load --warehouse {tmp}/dw --format delivery --input " + path)
    )
    run(
        "reports --warehouse {tmp}/dw --output {tmp}/reports --period 2025-07 --borough Corvane"
        " --drill-day 2025-07-10 --drill-location 1"
    )
    run(
        "dashboard --reports {tmp}/reports --output {tmp}/charts --borough corvane"
        " --compare Brinmoor Corvane Quellhaven"
    )
    run(
        "sql 'SELECT count(*) * :n AS n, :word AS word FROM fact_trip;' --warehouse {tmp}/dw"
        """ --param n:int=2 --param "word:str=it's=so" --save {tmp}/answer"""
    )
    correct_cmd = "correct --corrections {trip_corrections} --zones {taxi_zones} --warehouse {tmp}/dw"

    assert "lacks the trips' ids" in run(correct_cmd, exit_code=1)
    assert "`nope` cannot be resolved" in run(
        "sql 'SELECT nope' --warehouse {tmp}/dw", exit_code=1
    )
    assert_same_rows(
        spark.read.option("recursiveFileLookup", True).parquet(f"{tmp_path}/charts"),
        expected_rows(awkward.folder, "publish_dashboard"),
    )
    result_df = spark.read.parquet(f"{tmp_path}/answer")
    assert collect_tuples(result_df) == [
        (2 * load_result["row_counts"]["fact_trip"], "it's=so")
    ]


def test_load_month_then_apply_corrections(run):
    common_args = "--zones {taxi_zones} --warehouse {tmp}/dw"
    run("load-month --month 2025-07 --trips {raw_trips} " + common_args)
    assert run("unused --store {tmp}/dw") == ""

    result = json.loads(run("correct --corrections {trip_corrections} " + common_args))
    assert result["changed_cells"] > 0
    assert "/dw/fact_trip/" in run("unused --store {tmp}/dw")


def test_runs_single_report_and_drills_through_by_key(spark, run, tmp_path):
    def run_report(name: str, options: str) -> list:
        run(
            f"reports --warehouse {{tmp}}/dw --output {{tmp}}/out --only {name} {options}"
        )
        snapshot = TableStore(spark, f"{tmp_path}/out").snapshot()
        assert {folder.partition("/")[0] for folder in snapshot.folders} == {name}
        return snapshot.read(Table(name)).collect()

    run(
        "load-month --month 2025-07 --trips {raw_trips} --zones {taxi_zones} --warehouse {tmp}/dw"
    )
    top_row = run_report("top_day_zones", "--period 2025-07")[0]
    drill_args = f"--drill-day {top_row.pickup_date_key} --drill-location {top_row.pickup_location_key}"
    trips = run_report("trip_drill_through", f"{drill_args} --drill-trips 1000")

    assert (len(trips), sum(row.total_amount or 0 for row in trips)) == (
        top_row.trips,
        top_row.revenue,
    )
    assert (
        run_report("trip_drill_through", "--drill-day 20251399 --drill-location 1")
        == []
    )
    base_cmd = "reports --warehouse {tmp}/dw --period 2025-07 --only "
    assert "|trips_cash|" in run(base_cmd + "payment_mix")
    assert "There is no report nope" in run(base_cmd + "nope", exit_code=1)
    assert "busiest_hours needs borough" in run(base_cmd + "busiest_hours", exit_code=1)


def test_merge_and_stream_corrections(spark, awkward, run, tmp_path):
    run(
        "merge-corrections --trips {raw_trips} --corrections {trip_corrections} --store {tmp}"
    )
    run("stream latest-corrections --corrections {trip_corrections} --store {tmp}")

    store = TableStore(spark, str(tmp_path))
    assert_same_rows(
        read_stored_trips(store),
        expected_rows(awkward.folder, "merge_trip_corrections"),
    )
    expected_latest = expected_rows(awkward.folder, "stream_latest_corrections")
    assert_same_rows(store.read(LATEST_CORRECTIONS), expected_latest)


def test_train_and_score_fare_model(spark, run, tmp_path):
    run("train fare --trips {raw_trips} --model {tmp}/model")
    run(
        "score fare --trips {data}/legacy_trips.parquet --model {tmp}/model --output {tmp}/scored"
    )
    assert (
        spark.read.parquet(f"{tmp_path}/scored").filter("predicted_fare > 0").count()
        > 0
    )


def test_named_query_prints_result(run):
    assert "|trips|revenue" in run("query kpi_summary --data {data}")


@pytest.mark.parametrize(
    ("line", "message"),
    [
        ("sql 'SELECT 1' --warehouse {tmp}", "No warehouse has been loaded"),
        (
            "sql 'SELECT 1' --warehouse {tmp} --param a:int=1 --param int=2",
            "every parameter",
        ),
        ("stream daily-fact --trips {tmp} --store {tmp}", "needs --zones"),
        (
            "prepare --trips {tmp}/none --zones {taxi_zones} --output {tmp}",
            "Nothing found",
        ),
        (
            "score fare --trips {raw_trips} --model {tmp} --output {tmp}/x",
            "no table tariffs",
        ),
    ],
)
def test_invalid_usage_exits_with_error_message(run, line, message):
    assert message in run(line, exit_code=1)


def test_audit_load_days_and_compact_commands(run, tmp_path):
    (tmp_path / "in.csv").write_text('header\nan "unclosed quote\n')
    load_cmd = "load-days --trips {raw_trips} --zones {taxi_zones} --store {tmp}/trips"

    audit_output = run("audit --input {tmp}/in.csv --output {tmp}/findings")

    assert "in.csv|1|0|1|" in audit_output.replace(" ", "")
    assert json.loads(run(load_cmd))["added_trips"] > 100
    assert (
        json.loads(run("compact --store {tmp}/trips --rows-per-file 5"))[
            "rewritten_days"
        ]
        > 0
    )
    assert "pickup_day=" in run("unused --store {tmp}/trips")


def test_settles_trips_and_reproduces_point_in_time_figures(spark, run):
    common_args = (
        "--trips {raw_trips} --corrections {trip_corrections} --store {tmp}/books"
    )

    settlement = json.loads(run(f"settle {common_args}"))
    run(f"revisions {common_args}")

    expected_count = sum(
        settlement["outcomes"][name]["records"] for name in ("settled", "open_refund")
    )
    assert spark.read.parquet(settlement["path"]).count() == expected_count
    assert "|2025-07-" in run(
        "as-known --store {tmp}/books --period 2025-07 --on 2025-09-30"
    )
