"""Incremental monthly loads, whose cost scales with the month rather than the full history."""

from __future__ import annotations

import logging
from dataclasses import asdict

from pyspark.sql import DataFrame

from tripmart.functions.sql import aggregate, with_sql_columns, literal
from tripmart.runtime import temporary_results
from tripmart.sources.store import Snapshot, Table, TableStore
from tripmart.warehouse import facts, model
from tripmart.warehouse.dimensions import BuildContext, dim_location, write_dimensions
from tripmart.warehouse.layout import plan_trip_layout
from tripmart.warehouse.quality import LoadRejectedError, LoadReport, validate
from tripmart.warehouse.staging import stage_trips

log = logging.getLogger(__name__)

# Lineage table recording which daily fact cells each monthly file contributed trips to.
CELL_LOADS = Table("cell_loads", (*facts.CELL_KEY_COLUMNS, "file_month"))


def file_months(raw_trips: DataFrame) -> list[str]:
    """Return the distinct ``file_month`` values in load order."""
    return sorted(
        row.file_month for row in raw_trips.select("file_month").distinct().collect()
    )


def loaded_months(snapshot: Snapshot) -> list[str]:
    return snapshot.properties.get("loaded_months", [])


def load_month(
    store: TableStore,
    raw_trips: DataFrame,
    zones: DataFrame,
    file_month: str,
    allow_empty: bool = False,
) -> LoadReport | None:
    """Load one monthly file into the warehouse, skipping it if already loaded.

    Late-arriving trips affect earlier dates and peak concurrency is non-additive, so affected cells
    are recomputed from all their trips. The tables and the ``loaded_months`` property are committed
    atomically, so an interrupted run never leaves a partially loaded month.
    An empty month is rejected unless ``allow_empty`` is set, as its file would be skipped later.
    """
    snapshot = store.snapshot()
    if file_month in loaded_months(snapshot):
        log.info("%s is already loaded", file_month)
        return None
    if model.FACT_TRIP in snapshot and not loaded_months(snapshot):
        raise LoadRejectedError(
            f"{store.path} was loaded in full, and does not know its monthly files"
        )
    records = _filter_by_file_month(raw_trips, file_month)
    if not allow_empty and records.isEmpty():
        raise LoadRejectedError(f"No trip has the file_month {file_month}")
    if model.APPLIED_CORRECTIONS in snapshot:
        # Skip trips already replaced or deleted by a correction that arrived before them.
        records = records.join(
            snapshot.read(model.APPLIED_CORRECTIONS), "trip_id", "left_anti"
        )

    staged = stage_trips(records, zones)
    with temporary_results(store.spark), store.update() as draft:
        dimensions = write_dimensions(draft, staged)
        target_table = plan_trip_layout(draft, staged, dimensions)
        new_trips = draft.append(target_table, facts.fact_trip(staged, dimensions))
        affected_cells = draft.append(
            CELL_LOADS,
            with_sql_columns(
                facts.get_distinct_cells(new_trips), file_month=literal(file_month)
            ),
        )
        affected_days = model.BY_CELL_DAY.values_in(affected_cells)
        affected_trips = facts.filter_trips_by_cells(
            affected_cells, draft.read(model.FACT_TRIP, affected_days)
        )
        draft.upsert(model.FACT_DAILY, facts.fact_daily_zone_vendor(affected_trips))

        affected_months = {day // 100 for day in affected_days}
        days_to_validate = {
            day
            for day in draft.partitions(model.FACT_TRIP)
            if day // 100 in affected_months
        }
        trip_fact = draft.read(model.FACT_TRIP, days_to_validate)
        daily_fact = draft.read(model.FACT_DAILY, affected_months)
        report = validate(
            dimensions | {model.FACT_TRIP: trip_fact, model.FACT_DAILY: daily_fact}
        )
        draft.properties["load"] = asdict(report)
        draft.properties["loaded_months"] = sorted([*loaded_months(draft), file_month])
    log.info(
        "Loaded %s, which touched the pickup months %s",
        file_month,
        sorted(affected_months),
    )
    return report


def daily_fact_with_sources(snapshot: Snapshot) -> DataFrame:
    """Return the daily fact with each cell's count of monthly source files as ``file_months``."""
    source_counts = aggregate(
        snapshot.read(CELL_LOADS).groupBy(*facts.CELL_KEY_COLUMNS),
        file_months="INT(count(*))",
    )
    daily_fact = snapshot.read(model.FACT_DAILY).join(
        source_counts, list(facts.CELL_KEY_COLUMNS), "left"
    )
    return daily_fact.fillna({"file_months": 0})


def upsert_locations(
    store: TableStore, raw_trips: DataFrame, zones: DataFrame, file_month: str
) -> DataFrame:
    """Upsert one monthly file's locations into the location dimension and return the dimension.

    New members get the next surrogate keys. Existing members keep their keys, and their flags can
    be set but never cleared. The upsert is idempotent.
    """
    staged = stage_trips(_filter_by_file_month(raw_trips, file_month), zones)
    with store.update() as draft:
        locations = dim_location(
            staged, BuildContext(draft.get(model.DIM_LOCATION)), file_month
        )
        return draft.write(model.DIM_LOCATION, locations)


def _filter_by_file_month(raw_trips: DataFrame, file_month: str) -> DataFrame:
    return raw_trips.filter(f"file_month = {literal(file_month)}")
