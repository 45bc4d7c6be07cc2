"""Merge vendor corrections into trips and propagate them to the daily fact.

A correction replaces a whole trip (``upsert``) or removes it (``delete``). Messages may be
duplicated or out of order; the latest ``issued_at`` wins, with ties broken by the higher ID.
"""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame

from tripmart.functions import clock
from tripmart.functions.sql import with_sql_columns
from tripmart.operators.pruning import build_id_predicate
from tripmart.operators.ranking import first_per_group
from tripmart.runtime import materialize, temporary_results
from tripmart.schemas import TRIP_FIELDS
from tripmart.sources.store import Draft, Table, TableStore
from tripmart.warehouse import facts, model
from tripmart.warehouse.dimensions import write_dimensions
from tripmart.warehouse.layout import get_trip_layout
from tripmart.warehouse.quality import LoadRejectedError, validate
from tripmart.warehouse.staging import filter_by_pickup_days, stage_pickups, stage_trips

# Deleted trips are kept as tombstones so that a late-arriving older message cannot restore them.
TRIPS = model.trip_keyed_table("trips")
UNKNOWN_CORRECTIONS = Table("unknown_corrections", ("correction_id",))
CHANGED_CELLS = Table("changed_cells", facts.CELL_KEY_COLUMNS)

IS_UPSERT = "change_kind = 'upsert'"
IS_KNOWN_KIND = "change_kind IN ('upsert', 'delete')"
LATEST_FIRST_ORDER = "issued_at DESC, correction_id DESC"

_TRIP_COLUMNS = ("trip_id", *TRIP_FIELDS)


def get_latest_corrections(corrections: DataFrame) -> DataFrame:
    """Return the latest upsert or delete for each corrected trip."""
    return first_per_group(
        corrections.filter(IS_KNOWN_KIND), ["trip_id"], LATEST_FIRST_ORDER
    )


def corrected_trips(trips: DataFrame, latest_corrections: DataFrame) -> DataFrame:
    """Return each trip's ID and fields after applying the output of ``get_latest_corrections``."""
    unchanged = trips.join(latest_corrections.select("trip_id"), "trip_id", "left_anti")
    return unchanged.selectExpr(*_TRIP_COLUMNS).union(
        latest_corrections.filter(IS_UPSERT).selectExpr(*_TRIP_COLUMNS)
    )


def merge_trip_corrections(
    store: TableStore, trips: DataFrame, corrections: DataFrame
) -> None:
    """Merge new trips and corrections, either of which may be empty, into the stored trips.

    Messages with an unknown ``change_kind`` are quarantined. The merge is idempotent and
    independent of batching and arrival order. Only the files that contain an affected trip are
    read in full and rewritten.
    """
    base_trips = trips.selectExpr(
        *_TRIP_COLUMNS,
        "true AS was_received",
        "BIGINT(NULL) AS correction_id",
        "CAST(NULL AS TIMESTAMP_NTZ) AS issued_at",
        "false AS is_deleted",
    )
    with temporary_results(store.spark), store.update() as draft:
        if TRIPS in draft:
            affected_ids = trips.select("trip_id").union(corrections.select("trip_id"))
            base_trips = _merge_with_stored(
                base_trips, draft.matching(TRIPS, affected_ids)
            )
        changes = materialize(
            _build_new_versions(base_trips, get_latest_corrections(corrections))
        )
        draft.upsert(
            TRIPS, base_trips.join(changes, "trip_id", "left_anti").unionByName(changes)
        )
        draft.upsert(
            UNKNOWN_CORRECTIONS, corrections.filter(f"NOT {IS_KNOWN_KIND}").distinct()
        )


def read_stored_trips(store: TableStore) -> DataFrame:
    """Return non-deleted trips with their origin: ``original``, ``updated`` or ``inserted``."""
    origin = (
        "IF(correction_id IS NULL, 'original', IF(was_received, 'updated', 'inserted'))"
    )
    active_trips = store.read(TRIPS).filter("NOT is_deleted")
    return active_trips.selectExpr(
        *_TRIP_COLUMNS, f"{origin} AS origin", "correction_id"
    )


def refresh_daily_fact(
    store: TableStore, trips: DataFrame, corrections: DataFrame, zones: DataFrame
) -> DataFrame:
    """Refresh a daily mart built from raw ``trips`` with the full history of ``corrections``.

    Only cells containing some version of a corrected trip are recomputed, from the trips of those
    days. Returns the changed cells with ``cell_change``; a rerun returns none. The affected months
    are validated, and the results are available from ``quality.get_last_report``.
    """
    with temporary_results(store.spark), store.update() as draft:
        latest_corrections = materialize(get_latest_corrections(corrections))
        originals = _filter_corrected_trips(latest_corrections, trips).selectExpr(
            *_TRIP_COLUMNS
        )
        versions = originals.union(
            corrections.filter(IS_UPSERT).selectExpr(*_TRIP_COLUMNS)
        )
        staged_upserts = stage_trips(latest_corrections.filter(IS_UPSERT), zones)
        dimensions = write_dimensions(draft, staged_upserts, model.DAILY_DIMENSIONS)

        def stage_with_keys(raw: DataFrame) -> DataFrame:
            staged = stage_pickups(raw, zones, facts.SUMMED_MEASURES)
            return facts.with_keys(staged, dimensions, model.DAILY_ROLES)

        affected_cells = materialize(
            facts.get_distinct_cells(stage_with_keys(versions))
        )
        days = affected_cells.selectExpr(
            f"unix_date({clock.date_from_key('date_key')})"
        ).distinct()
        candidates = filter_by_pickup_days(trips, [day for (day,) in days.collect()])
        changed = _refresh_cells(
            draft,
            stage_with_keys(corrected_trips(candidates, latest_corrections)),
            affected_cells,
        )
        daily_fact = draft.read(
            model.FACT_DAILY, model.BY_CELL_MONTH.values_in(affected_cells)
        )
        draft.properties["load"] = asdict(
            validate(dimensions | {model.FACT_DAILY: daily_fact})
        )
        return changed


def correct_warehouse(
    store: TableStore, corrections: DataFrame, zones: DataFrame
) -> DataFrame:
    """Apply corrections to both fact tables, independent of batching and arrival order.

    Raw trips are not read. Corrected trips are located using only the ID and cell key columns, only
    their files are rewritten, and only their days are reread and validated. Like
    ``refresh_daily_fact``, returns the changed daily fact cells and stores a validation report.
    """
    with temporary_results(store.spark), store.update() as draft:
        if not draft.properties.get("source_ids", True):
            raise LoadRejectedError(
                f"{store.path} was loaded from CSV, which lacks the trips' ids"
            )
        if model.APPLIED_CORRECTIONS in draft:
            applied = draft.matching(model.APPLIED_CORRECTIONS, corrections)
            corrections = corrections.unionByName(applied)
        latest_corrections = draft.upsert(
            model.APPLIED_CORRECTIONS, get_latest_corrections(corrections)
        )
        staged_upserts = stage_trips(latest_corrections.filter(IS_UPSERT), zones)
        key_columns = ["trip_id", *(role.key for role in model.DAILY_ROLES)]
        stale = materialize(
            _filter_corrected_trips(
                latest_corrections, draft.read(model.FACT_TRIP).select(*key_columns)
            )
        )
        tables = write_dimensions(draft, staged_upserts)
        upserted = draft.upsert(
            get_trip_layout(draft), facts.fact_trip(staged_upserts, tables), stale
        )
        affected_cells = materialize(
            facts.get_distinct_cells(stale.union(upserted.select(*key_columns)))
        )
        days = model.BY_CELL_DAY.values_in(affected_cells)
        tables[model.FACT_TRIP] = draft.read(model.FACT_TRIP, days)
        changed = _refresh_cells(draft, tables[model.FACT_TRIP], affected_cells)
        tables[model.FACT_DAILY] = draft.read(
            model.FACT_DAILY, {day // 100 for day in days}
        )
        draft.properties["load"] = asdict(validate(tables))
        return changed


def _filter_corrected_trips(corrections: DataFrame, trips: DataFrame) -> DataFrame:
    return trips.filter(build_id_predicate(corrections, "trip_id")).join(
        corrections, "trip_id", "left_semi"
    )


def _merge_with_stored(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Merge incoming and stored trips; on a match, keep the stored row and set ``was_received``."""
    incoming_ids = incoming.selectExpr("trip_id", "true AS has_arrived")
    flagged = with_sql_columns(
        stored.join(incoming_ids, "trip_id", "left"),
        was_received="was_received OR has_arrived IS TRUE",
    )
    return incoming.join(stored, "trip_id", "left_anti").unionByName(
        flagged.drop("has_arrived")
    )


def _build_new_versions(
    base_trips: DataFrame, latest_corrections: DataFrame
) -> DataFrame:
    """Build trip versions from the corrections that are newer than any already applied."""
    applied = base_trips.selectExpr(
        "trip_id", "was_received", "struct(issued_at, correction_id) last"
    )
    return (
        latest_corrections.join(applied, "trip_id", "left")
        .filter("last.correction_id IS NULL OR struct(issued_at, correction_id) > last")
        .selectExpr(
            *_TRIP_COLUMNS,
            "was_received IS TRUE AS was_received",
            "correction_id",
            "issued_at",
            f"NOT {IS_UPSERT} AS is_deleted",
        )
    )


def _refresh_cells(
    draft: Draft, trips: DataFrame, affected_cells: DataFrame
) -> DataFrame:
    """Recompute ``affected_cells`` from trips with dimension keys; write and return the changes."""
    cell_key = list(facts.CELL_KEY_COLUMNS)
    measures = f"struct({', '.join(facts.DAILY_MEASURES)})"
    before = draft.matching(model.FACT_DAILY, affected_cells).selectExpr(
        *cell_key, f"{measures} AS before"
    )
    recomputed = facts.fact_daily_zone_vendor(
        facts.filter_trips_by_cells(affected_cells, trips)
    )
    after = recomputed.selectExpr(*cell_key, f"{measures} AS after")
    change_type = (
        "IF(before IS NULL, 'inserted', IF(after IS NULL, 'deleted', 'updated'))"
    )
    diff = before.join(after, cell_key, "full").filter("NOT before <=> after")
    changed = draft.write(
        CHANGED_CELLS,
        diff.selectExpr(*cell_key, f"{change_type} AS cell_change", "after.*"),
    )
    draft.upsert(
        model.FACT_DAILY,
        changed.filter("cell_change <> 'deleted'").drop("cell_change"),
        deleted=changed.filter("cell_change = 'deleted'"),
    )
    return changed
