"""Full loads. Each atomically replaces the whole warehouse, or fails and leaves it unchanged."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict, replace

from pyspark.sql import DataFrame, SparkSession

from tripmart.functions import labels
from tripmart.functions.sql import with_sql_columns
from tripmart.runtime import run_concurrently, temporary_results
from tripmart.sources import deliveries
from tripmart.sources.folder import fingerprint
from tripmart.sources.store import Draft, Table, TableStore
from tripmart.warehouse import facts, model
from tripmart.warehouse.dimensions import write_dimensions
from tripmart.warehouse.layout import plan_trip_layout
from tripmart.warehouse.prepare import deliver_trips
from tripmart.warehouse.quality import LoadReport, validate
from tripmart.warehouse.staging import stage_processed_trips

log = logging.getLogger(__name__)

CSV_READERS = {
    "csv": deliveries.read_foreign_csv,
    "lines": deliveries.read_line_table,
    "delivery": deliveries.read_delivery,
}


def load_warehouse(
    store: TableStore,
    staged: DataFrame,
    *,
    keep_staging: bool = True,
    source_ids: bool = True,
) -> LoadReport:
    """Build, validate and commit the eight dimensions and both fact tables from staged trips.

    The trips are scanned twice, for the dimensions and for the fact, and are also counted by date
    and location to plan the file layout. ``keep_staging`` writes them to the staging table first,
    which avoids re-parsing text input and enables validation of the staged columns.
    ``source_ids`` records whether ``trip_id`` is the id that vendor corrections refer to.
    """
    with temporary_results(store.spark), store.update(start_empty=True) as draft:
        tables = {}
        if keep_staging:
            staged = tables[model.STG_TRIP] = draft.write(model.STG_TRIP, staged)
        tables |= write_dimensions(draft, staged)

        def load_facts() -> LoadReport:
            target_table = plan_trip_layout(draft, staged, tables)
            trips = draft.write(target_table, facts.fact_trip(staged, tables))
            return _run_steps_concurrently(
                draft,
                lambda: validate(
                    tables | {model.FACT_TRIP: trips}, only=[model.FACT_TRIP]
                ),
                lambda: _write_and_check_fact(
                    draft, tables, model.FACT_DAILY, facts.fact_daily_zone_vendor(trips)
                ),
            )

        report = _run_steps_concurrently(draft, lambda: validate(tables), load_facts)
        draft.properties |= {"load": asdict(report), "source_ids": source_ids}
    log.info("Loaded %s; rows: %s", store.path, report.row_counts)
    return report


def load_trip_fact(store: TableStore, staged: DataFrame) -> LoadReport:
    """Load a data mart with the trip fact and its eight dimensions."""
    return _load_mart(store, staged, model.DIMENSIONS, model.FACT_TRIP, facts.fact_trip)


def load_daily_fact(store: TableStore, staged: DataFrame) -> LoadReport:
    """Load a data mart with the daily fact and its three dimensions, but no trip-level rows."""

    def build_daily_fact(trips: DataFrame, dimensions: facts.Dimensions) -> DataFrame:
        return facts.fact_daily_zone_vendor(
            facts.with_keys(trips, dimensions, model.DAILY_ROLES)
        )

    return _load_mart(
        store, staged, model.DAILY_DIMENSIONS, model.FACT_DAILY, build_daily_fact
    )


def load_warehouse_from_csv(
    spark: SparkSession,
    input_paths: Sequence[str],
    warehouse_path: str,
    input_format: str = "csv",
) -> LoadReport:
    """Reload the warehouse from processed trips.

    ``input_format`` is ``csv`` for another operator's files, ``lines`` for such files landed in
    Parquet with one row per line, or ``delivery`` for the output of ``deliver_trips``.
    """
    processed = CSV_READERS[input_format](spark, *input_paths)
    # CSV rows have no key, so use their position in the input split, which is stable on task retry.
    trip_id_sql = (
        "line_id" if "line_id" in processed.columns else "monotonically_increasing_id()"
    )
    staged = stage_processed_trips(with_sql_columns(processed, trip_id=trip_id_sql))
    return load_warehouse(TableStore(spark, warehouse_path), staged, source_ids=False)


def build_warehouse(
    spark: SparkSession,
    trip_paths: Sequence[str],
    zone_path: str,
    warehouse_path: str,
    *,
    delivery_folder: str | None = None,
    outside: str = labels.OUTSIDE,
) -> LoadReport:
    """Run the end-to-end pipeline from raw trip files to processed CSV to validated star schema.

    The completed delivery is recorded in the warehouse properties, so an interrupted run resumes
    from it unless the input files have changed.
    """
    store = TableStore(spark, warehouse_path)
    folder = delivery_folder or f"{store.path}/deliveries"
    inputs = [fingerprint(spark, [*trip_paths, zone_path]), folder, outside]
    pending = store.snapshot().properties.get("pending_delivery", {})
    if pending.get("inputs") == inputs:
        log.info("Resuming from delivery %s", pending["path"])
    else:
        delivery = deliver_trips(spark, trip_paths, zone_path, folder, outside=outside)
        pending = {
            "inputs": inputs,
            "path": delivery.path,
            "row_counts": delivery.row_counts,
        }
        with store.update() as draft:
            draft.properties["pending_delivery"] = pending
    report = load_warehouse_from_csv(
        spark, [pending["path"]], warehouse_path, "delivery"
    )
    return replace(report, row_counts=pending["row_counts"] | report.row_counts)


def _load_mart(
    store: TableStore,
    staged: DataFrame,
    dimension_tables: Sequence[Table],
    fact_table: Table,
    build_fact: Callable[[DataFrame, facts.Dimensions], DataFrame],
) -> LoadReport:
    with temporary_results(store.spark), store.update(start_empty=True) as draft:
        dimensions = write_dimensions(draft, staged, dimension_tables)

        def load_fact() -> LoadReport:
            target_table = (
                plan_trip_layout(draft, staged, dimensions)
                if fact_table == model.FACT_TRIP
                else fact_table
            )
            return _write_and_check_fact(
                draft, dimensions, target_table, build_fact(staged, dimensions)
            )

        report = _run_steps_concurrently(draft, lambda: validate(dimensions), load_fact)
        draft.properties["load"] = asdict(report)
    return report


def _write_and_check_fact(
    draft: Draft, dimensions: facts.Dimensions, fact_table: Table, rows: DataFrame
) -> LoadReport:
    """Write a fact table and validate the written data."""
    return validate(
        {**dimensions, fact_table: draft.write(fact_table, rows)}, only=[fact_table]
    )


def _run_steps_concurrently(
    draft: Draft, *steps: Callable[[], LoadReport]
) -> LoadReport:
    """Run steps concurrently so that validation overlaps with writes, and merge their reports."""
    return sum(
        run_concurrently(draft.spark, dict(enumerate(steps))).values(), LoadReport()
    )
