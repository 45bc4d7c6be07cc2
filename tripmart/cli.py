"""Run the warehouse's jobs: python -m tripmart COMMAND, or the same under spark-submit."""

from __future__ import annotations

import argparse
import json
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import date
from decimal import Decimal
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tripmart import schemas
from tripmart.functions import labels
from tripmart.models import anomalies, durations, fares, payments
from tripmart.period import Period
from tripmart.plans import named_queries
from tripmart.reporting import suite
from tripmart.reporting.dashboard import MissingReportError, publish_dashboard
from tripmart.reporting.suite import ReportSelectionError, ReportSettings
from tripmart.runtime import build_session, temporary_results
from tripmart.sources import deliveries
from tripmart.sources.store import MissingTableError, TableStore
from tripmart.sources.trips import read_trip_history
from tripmart.sources.zones import read_zones
from tripmart.streaming import corrections as correction_streams
from tripmart.streaming import demand as demand_streams
from tripmart.streaming import trips as trip_streams
from tripmart.streaming.feeds import read_feed
from tripmart.warehouse import (
    corrections,
    daily_loads,
    delivery_audit,
    increments,
    load,
    prepare,
    revisions,
    settlement,
)
from tripmart.warehouse.quality import LoadRejectedError, get_last_report
from tripmart.warehouse.star import Parameter, Warehouse

Options = argparse.Namespace
Command = Callable[[SparkSession, Options], None]

MODELS = {"fare": fares, "duration": durations, "cash": payments, "anomaly": anomalies}
# Maps each stream name to its start function and required input options.
STREAMS = {
    "trip-load": (trip_streams.stream_trip_load, ("trips", "zones")),
    "daily-fact": (trip_streams.stream_daily_fact, ("trips", "zones")),
    "distinct-trips": (trip_streams.stream_distinct_trips, ("trips",)),
    "zone-demand": (demand_streams.stream_zone_demand, ("trips",)),
    "pickup-bursts": (demand_streams.stream_pickup_bursts, ("trips",)),
    "latest-corrections": (
        correction_streams.stream_latest_corrections,
        ("corrections",),
    ),
    "correction-matches": (
        correction_streams.stream_correction_matches,
        ("trips", "corrections"),
    ),
}
LINE_READERS = {"csv": deliveries.number_lines, "lines": deliveries.read_landed_lines}
PARAMETER_TYPES = {"int": int, "float": float, "str": str}

_SHARED_OPTIONS = {
    "trips": {
        "required": True,
        "nargs": "+",
        "help": "Parquet trip files, folders or globs",
    },
    "zones": {
        "required": True,
        "help": "the zone lookup, as Parquet or as a .csv file",
    },
    "outside": {
        "default": labels.OUTSIDE,
        "help": "the name of the zone outside the city",
    },
    "corrections": {
        "required": True,
        "nargs": "+",
        "help": "Parquet files of corrections",
    },
    "warehouse": {"required": True, "help": "the folder of the warehouse"},
    "store": {"required": True, "help": "the folder of the stored tables"},
    "output": {"required": True, "help": "the folder to write to"},
    "save": {
        "help": "write the result as Parquet to this new folder instead of showing it"
    },
    "rows": {"type": int, "default": 50, "help": "how many rows to show"},
}


class CommandError(Exception):
    """An expected command failure, reported without a stack trace."""


_EXPECTED_ERRORS = (
    AnalysisException,
    CommandError,
    LoadRejectedError,
    MissingReportError,
    MissingTableError,
    OSError,
    ReportSelectionError,
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the process's exit code."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tripmart").setLevel(logging.INFO)
    try:
        spark = build_session(options.master)
        with temporary_results(spark):
            options.run(spark, options)
    except _EXPECTED_ERRORS as error:
        # Print only the first line, since Spark appends the full query plan to its messages.
        print("error:", str(error).strip().partition("\n")[0], file=sys.stderr)
        return 1
    return 0


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tripmart", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, if spark-submit does not set it"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Command, *shared_options: str
    ) -> Callable[..., argparse.Action]:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in shared_options:
            subparser.add_argument(f"--{option}", **_SHARED_OPTIONS[option])
        return subparser.add_argument

    add_arg = add_command(
        "prepare", _run_prepare, "trips", "zones", "outside", "output"
    )
    add_arg("--limit", type=int, help="draw this many raw trips first")
    add_arg("--seed", type=int, default=0)
    add_arg("--unmapped", default=labels.UNMAPPED, help="the label of an unknown code")

    add_arg = add_command("load", _run_load, "warehouse")
    add_arg(
        "--input", required=True, nargs="+", help="files or folders of processed trips"
    )
    add_arg("--format", choices=load.CSV_READERS, default="csv")

    add_arg = add_command("audit", _run_audit, "output", "rows")
    add_arg(
        "--input", required=True, nargs="+", help="files or folders of processed trips"
    )
    add_arg("--format", choices=LINE_READERS, default="csv")

    add_arg = add_command("build", _run_build, "trips", "zones", "outside", "warehouse")
    add_arg("--deliveries", help="the folder for the CSV, if not within the warehouse")

    add_arg = add_command(
        "load-month", _run_load_month, "trips", "zones", "outside", "warehouse"
    )
    add_arg("--month", required=True, help="the file_month to load, such as 2025-07")

    add_command("load-days", _run_load_days, "trips", "zones", "outside", "store")
    add_arg = add_command("compact", _run_compact, "store")
    add_arg("--rows-per-file", type=int, default=daily_loads.ROWS_PER_FILE)

    add_command(
        "merge-corrections", _run_merge_corrections, "trips", "corrections", "store"
    )
    add_command("correct", _run_correct, "corrections", "zones", "outside", "warehouse")

    add_arg = add_command("settle", _run_settle, "trips", "corrections", "store")
    add_arg(
        "--max-drift",
        type=int,
        default=60,
        help="the seconds by which a ride's copies differ",
    )

    add_command("revisions", _run_revisions, "trips", "corrections", "store")
    add_arg = add_command("as-known", _run_as_known, "store", "save", "rows")
    add_arg(
        "--period",
        required=True,
        type=Period.parse,
        help="2025-07 or 2025-07-01..2025-07-15",
    )
    add_arg(
        "--on", required=True, type=date.fromisoformat, help="the date of the report"
    )

    add_arg = add_command("reports", _run_reports, "warehouse", "rows")
    add_arg(
        "--only",
        nargs="+",
        default=suite.ALL_REPORTS,
        metavar="REPORT",
        help="of %(default)s",
    )
    add_arg("--output", help="save the results in this folder instead of showing them")
    add_arg("--period", type=Period.parse, help="2025-07 or 2025-07-01..2025-07-15")
    add_arg("--borough", help="whose busiest hours to rank")
    add_arg("--drill-day", type=_parse_day, help="2025-07-10, or its key 20250710")
    add_arg("--drill-location", nargs="+", help="its three labels, or its key")
    add_arg("--drill-trips", type=int, default=ReportSettings.drill_trips)
    add_arg("--night-hours", type=int, nargs=2, default=ReportSettings.night_hours)
    add_arg("--pareto-share", type=Decimal, default=ReportSettings.pareto_share)
    add_arg("--top-day-zones", type=int, default=ReportSettings.top_day_zones)
    add_arg("--split-day", type=int, default=ReportSettings.split_day)

    add_arg = add_command("dashboard", _run_dashboard, "output")
    add_arg("--reports", required=True, help="the folder of the saved reports")
    add_arg("--borough", required=True, help="whose payments to split")
    add_arg(
        "--compare",
        required=True,
        nargs="+",
        help="the boroughs whose change to compare",
    )

    add_arg = add_command("sql", _run_sql, "warehouse", "save", "rows")
    add_arg("statement", help="SQL text, or @ and the path of a file that holds it")
    add_arg(
        "--param",
        action="append",
        default=[],
        type=_parse_parameter,
        metavar="[NAME:]TYPE=VALUE",
        help="an int, float or str for a :NAME marker or, without a name, for the next ?",
    )

    add_arg = add_command("stream", _stream, "store", "outside")
    add_arg("name", choices=STREAMS)
    add_arg("--trips", help="the folder in which trip files land")
    add_arg("--corrections", help="the folder in which correction files land")
    add_arg("--zones", help=_SHARED_OPTIONS["zones"]["help"])
    add_arg("--every", help="keep running at an interval such as '1 minute'")
    add_arg("--files-per-batch", type=int)

    for add_arg in (
        add_command("train", _run_train, "trips"),
        add_command("score", _run_score, "trips", "output"),
    ):
        add_arg("kind", choices=MODELS)
        add_arg("--model", required=True, help="the folder of the saved model")

    add_arg = add_command("query", _run_query, "save", "rows")
    add_arg("name", choices=named_queries(), metavar="NAME", help="one of: %(choices)s")
    add_arg("--data", required=True, help="the folder of the input tables")

    add_arg = add_command("unused", _run_unused, "store")
    add_arg("--keep-versions", type=int, default=1)
    return parser


def _run_prepare(spark: SparkSession, options: Options) -> None:
    """Convert raw trip files into a processed CSV delivery."""
    delivery = prepare.deliver_trips(
        spark,
        options.trips,
        options.zones,
        options.output,
        limit=options.limit,
        seed=options.seed,
        outside=options.outside,
        unmapped=options.unmapped,
    )
    print(json.dumps({"path": delivery.path, "row_counts": delivery.row_counts}))


def _run_load(spark: SparkSession, options: Options) -> None:
    """Reload the warehouse from processed CSV files."""
    report = load.load_warehouse_from_csv(
        spark, options.input, options.warehouse, options.format
    )
    print(json.dumps(asdict(report)))


def _run_audit(spark: SparkSession, options: Options) -> None:
    """Save an audit of processed CSV data a load would drop or corrupt; show per-file counts."""
    lines_df = LINE_READERS[options.format](spark, *options.input)
    file_counts_df = delivery_audit.audit_deliveries(
        TableStore(spark, options.output), lines_df
    )
    file_counts_df.orderBy("file_name").show(options.rows, truncate=False)


def _run_build(spark: SparkSession, options: Options) -> None:
    """Prepare raw trip files and reload the warehouse from them."""
    report = load.build_warehouse(
        spark,
        options.trips,
        options.zones,
        options.warehouse,
        delivery_folder=options.deliveries,
        outside=options.outside,
    )
    print(json.dumps(asdict(report)))


def _run_load_month(spark: SparkSession, options: Options) -> None:
    """Incrementally load one monthly file into the warehouse."""
    store = TableStore(spark, options.warehouse)
    raw_df = read_trip_history(spark, *options.trips)
    if report := increments.load_month(
        store, raw_df, _read_repaired_zones(spark, options), options.month
    ):
        print(json.dumps(asdict(report)))


def _run_load_days(spark: SparkSession, options: Options) -> None:
    """Stage newly received trips into a stored table, each exactly once."""
    store = TableStore(spark, options.store)
    raw_df = read_trip_history(spark, *options.trips)
    added_count = daily_loads.load_received_trips(
        store, raw_df, _read_repaired_zones(spark, options)
    )
    print(json.dumps({"added_trips": added_count}))


def _run_compact(spark: SparkSession, options: Options) -> None:
    """Compact the small files written by 'load-days'; run 'unused' to list the replaced ones."""
    rewritten_days = daily_loads.compact_trips(
        TableStore(spark, options.store), options.rows_per_file
    )
    print(json.dumps({"rewritten_days": len(rewritten_days)}))


def _run_settle(spark: SparkSession, options: Options) -> None:
    """Store revenue-generating trips and quarantine the rest with their settlement outcome."""
    store = TableStore(spark, options.store)
    raw_df = read_trip_history(spark, *options.trips)
    totals_df = settlement.settle_trips(
        store, raw_df, _read_corrections(spark, options), options.max_drift
    )
    outcomes = {
        name: {"records": count, "amount": str(amount)}
        for name, count, amount in totals_df.collect()
    }
    print(
        json.dumps({"path": settlement.get_settled_folder(store), "outcomes": outcomes})
    )


def _run_revisions(spark: SparkSession, options: Options) -> None:
    """Store the revision history of daily trip counts and revenue."""
    raw_df = read_trip_history(spark, *options.trips)
    revisions_df = revisions.revenue_revisions(
        raw_df, _read_corrections(spark, options)
    )
    TableStore(spark, options.store).save(revisions.REVENUE_REVISIONS, revisions_df)


def _run_as_known(spark: SparkSession, options: Options) -> None:
    """Query the stored revisions for a period's daily totals as of a given date."""
    store = TableStore(spark, options.store)
    _save_or_show(
        revisions.get_revenue_as_of(store, options.period, options.on), options
    )


def _run_merge_corrections(spark: SparkSession, options: Options) -> None:
    """Merge raw trips and their corrections into a stored trip table."""
    store = TableStore(spark, options.store)
    raw_df = read_trip_history(spark, *options.trips)
    corrections.merge_trip_corrections(store, raw_df, _read_corrections(spark, options))


def _run_correct(spark: SparkSession, options: Options) -> None:
    """Apply corrections to both fact tables of a warehouse that is loaded by month."""
    store = TableStore(spark, options.warehouse)
    corrections_df = _read_corrections(spark, options)
    changed_cells_df = corrections.correct_warehouse(
        store, corrections_df, _read_repaired_zones(spark, options)
    )
    warnings = get_last_report(store.snapshot()).warnings
    print(json.dumps({"changed_cells": changed_cells_df.count(), "warnings": warnings}))


def _run_reports(spark: SparkSession, options: Options) -> None:
    """Run all nine standard reports or a subset, and show or save the results."""
    match options.drill_location:
        case None:
            location = None
        case [key] if key.isdigit():
            location = int(key)
        case [borough, zone_name, service_zone]:
            location = (borough, zone_name, service_zone)
        case _:
            raise CommandError(
                "--drill-location takes a location's three labels, or its key"
            )
    settings = ReportSettings(
        period=options.period,
        borough=options.borough,
        drill_day=options.drill_day,
        drill_location=location,
        drill_trips=options.drill_trips,
        night_hours=tuple(options.night_hours),
        pareto_share=options.pareto_share,
        top_day_zones=options.top_day_zones,
        split_day=options.split_day,
    )
    report_names = options.only
    if not options.output:
        results = suite.run_chosen_reports(
            spark, options.warehouse, report_names, settings
        )
        for name, report_df in results.items():
            print(name)
            report_df.show(options.rows, truncate=False)
        return
    failures = suite.run_report_suite(
        spark, options.warehouse, options.output, settings, report_names
    )
    suite.control_totals(
        TableStore(spark, options.output).snapshot(), report_names
    ).show(truncate=False)
    if failures:
        raise CommandError(f"These reports failed: {', '.join(sorted(failures))}")


def _run_dashboard(spark: SparkSession, options: Options) -> None:
    """Publish the eight chart datasets from saved reports."""
    publish_dashboard(
        spark, options.reports, options.output, options.borough, options.compare
    )


def _run_sql(spark: SparkSession, options: Options) -> None:
    """Run a SQL statement on the warehouse."""
    statement = options.statement
    if statement.startswith("@"):
        statement = Path(statement[1:]).read_text(encoding="utf-8")
    named_params = {name: value for name, value in options.param if name}
    if named_params and len(named_params) < len(options.param):
        raise CommandError("Give every parameter a name of its own, or none a name")
    params = named_params or [value for _, value in options.param]
    _save_or_show(
        Warehouse.open(spark, options.warehouse).sql(statement, params), options
    )


def _stream(spark: SparkSession, options: Options) -> None:
    """Run a stream until all available data is processed, or indefinitely with --every."""
    start_stream, input_names = STREAMS[options.name]
    if missing := [f"--{name}" for name in input_names if not getattr(options, name)]:
        raise CommandError(f"{options.name} needs {' and '.join(missing)}")
    feed_schemas = {"trips": schemas.RAW_TRIPS, "corrections": schemas.TRIP_CORRECTIONS}
    input_dfs = (
        (
            read_feed(
                spark,
                getattr(options, name),
                feed_schemas[name],
                options.files_per_batch,
            )
            if name in feed_schemas
            else _read_repaired_zones(spark, options)
        )
        for name in input_names
    )
    start_stream(
        *input_dfs, TableStore(spark, options.store), every=options.every
    ).awaitTermination()


def _run_train(spark: SparkSession, options: Options) -> None:
    """Train a model on trip files and save it."""
    MODELS[options.kind].train(read_trip_history(spark, *options.trips), options.model)


def _run_score(spark: SparkSession, options: Options) -> None:
    """Score trip files with a saved model."""
    model_module = MODELS[options.kind]
    scored_df = model_module.score(
        read_trip_history(spark, *options.trips),
        model_module.load(spark, options.model),
    )
    scored_df.write.parquet(options.output)


def _run_query(spark: SparkSession, options: Options) -> None:
    """Run a named query on a folder of input tables."""
    _save_or_show(named_queries()[options.name](spark, options.data), options)


def _run_unused(spark: SparkSession, options: Options) -> None:
    """List the folders referenced only by old versions of a store or warehouse."""
    for folder in TableStore(spark, options.store).unused_folders(
        options.keep_versions
    ):
        print(folder)


def _read_repaired_zones(spark: SparkSession, options: Options) -> DataFrame:
    return prepare.repair_zones(read_zones(spark, options.zones), options.outside)


def _read_corrections(spark: SparkSession, options: Options) -> DataFrame:
    return spark.read.schema(schemas.to_ddl(schemas.TRIP_CORRECTIONS)).parquet(
        *options.corrections
    )


def _save_or_show(df: DataFrame, options: Options) -> None:
    if options.save:
        df.write.parquet(options.save)
    else:
        df.show(options.rows, truncate=False)


def _parse_day(text: str) -> date | int:
    return int(text) if text.isdigit() else date.fromisoformat(text)


def _parse_parameter(text: str) -> tuple[str, Parameter]:
    declaration, separator, value = text.partition("=")
    name, _, type_name = declaration.rpartition(":")
    if not separator or type_name not in PARAMETER_TYPES:
        raise argparse.ArgumentTypeError(
            f"{text!r} is not [NAME:]TYPE=VALUE with a known TYPE"
        )
    return name, PARAMETER_TYPES[type_name](value)
