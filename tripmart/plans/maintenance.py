"""Table maintenance queries: incremental monthly loads, corrections and zone history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripmart.functions import clock
from tripmart.plans.defaults import MONTH
from tripmart.plans.inputs import Inputs, create_store
from tripmart.reporting import reports
from tripmart.runtime import materialize
from tripmart.warehouse import (
    corrections,
    daily_loads,
    facts,
    increments,
    load,
    model,
    revisions,
    settlement,
    staging,
)
from tripmart.warehouse import zone_history as history
from tripmart.warehouse.star import Warehouse


def load_monthly_increments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the monthly files incrementally and return the final daily fact table."""
    inputs = Inputs(spark, data_dir)
    store = create_store(spark, "warehouse")
    raw, zones = inputs.raw(), inputs.zones()
    for month in _months_to_load(raw):
        increments.load_month(store, raw, zones, month, allow_empty=True)
    snapshot = store.snapshot()
    return Warehouse(snapshot).labelled_cells(
        increments.daily_fact_with_sources(snapshot)
    )


def upsert_location_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each month's locations with stable surrogate keys and return the final dimension."""
    inputs = Inputs(spark, data_dir)
    store = create_store(spark, "locations")
    raw, zones = inputs.raw(), inputs.zones()
    for month in _months_to_load(raw):
        increments.upsert_locations(store, raw, zones, month)
    return store.read(model.DIM_LOCATION)


def merge_trip_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge trips and their corrections into a stored table and return the non-deleted trips."""
    inputs = Inputs(spark, data_dir)
    store = create_store(spark, "trips")
    corrections.merge_trip_corrections(
        store, inputs.raw(), inputs.read("trip_corrections")
    )
    return corrections.read_stored_trips(store)


def refresh_daily_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the daily fact table, apply corrections and return the changed rows."""
    inputs = Inputs(spark, data_dir)
    store = create_store(spark, "daily-mart")
    raw, zones = inputs.raw(), inputs.zones()
    load.load_daily_fact(store, staging.stage_trips(raw, zones))
    changed = corrections.refresh_daily_fact(
        store, raw, inputs.read("trip_corrections"), zones
    )
    return Warehouse(store.snapshot()).labelled_cells(changed)


def correct_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the warehouse, correct both fact tables in place and return the updated daily fact."""
    inputs = Inputs(spark, data_dir)
    store = create_store(spark, "warehouse")
    load.load_warehouse(store, inputs.staged(), keep_staging=False)
    corrections.correct_warehouse(
        store, inputs.read("trip_corrections"), inputs.zones()
    )
    warehouse = Warehouse(store.snapshot())
    return warehouse.labelled_cells(warehouse.read(model.FACT_DAILY))


def reconcile_stale_daily_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the uncorrected daily fact against corrected trips and return the drift per day."""
    inputs = Inputs(spark, data_dir)
    raw, zones = inputs.raw(MONTH), inputs.zones()
    latest = materialize(
        corrections.get_latest_corrections(inputs.read("trip_corrections"))
    )
    corrected = staging.filter_by_pickup_period(
        corrections.corrected_trips(raw, latest), MONTH
    )
    stale = facts.daily_totals(
        staging.stage_pickups(raw, zones), facts.CELL_LABEL_COLUMNS
    )
    drift = reports.reconcile_facts(
        staging.stage_pickups(corrected, zones),
        stale,
        facts.CELL_LABEL_COLUMNS,
        by=["date_key"],
    )
    return drift.selectExpr(
        f"{clock.date_from_key('date_key')} AS full_date", "* EXCEPT (date_key)"
    )


def revenue_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save every revision of each day's trip count and revenue, with the dates it was current."""
    inputs = Inputs(spark, data_dir)
    store = create_store(spark, "revisions")
    versions = revisions.revenue_revisions(
        inputs.raw(), inputs.read("trip_corrections")
    )
    return store.save(revisions.REVENUE_REVISIONS, versions)


def settle_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save revenue and non-revenue trips separately and return each trip's settlement outcome."""
    inputs = Inputs(spark, data_dir)
    store = create_store(spark, "settlement")
    settlement.settle_trips(store, inputs.raw(), inputs.read("trip_corrections"))
    return settlement.ledger(store.snapshot())


def compact_stored_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load trips by received date, compact the files and return each pickup day's totals
    with its file counts before and after compaction."""
    inputs = Inputs(spark, data_dir)
    store = create_store(spark, "trips")
    daily_loads.load_received_trips(store, inputs.raw(), inputs.zones())
    file_counts = daily_loads.summarize_pickup_days(store).selectExpr(
        "pickup_date_key", "files AS files_before"
    )
    counts_before = materialize(file_counts)
    daily_loads.compact_trips(store)
    comparison = daily_loads.summarize_pickup_days(store).join(
        counts_before, "pickup_date_key"
    )
    return comparison.selectExpr("* EXCEPT (files)", "files AS files_after")


def zone_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save every version of each zone's labels with its effective dates (SCD Type 2)."""
    versions = _build_zone_history(Inputs(spark, data_dir))
    return create_store(spark, "zones").save(history.ZONE_HISTORY, versions)


def revenue_by_zone_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly revenue by the zone labels in effect on each trip's pickup date."""
    inputs = Inputs(spark, data_dir)
    return history.revenue_by_zone_as_of(inputs.raw(), _build_zone_history(inputs))


def _build_zone_history(inputs: Inputs) -> DataFrame:
    return history.zone_history(inputs.lookup(), inputs.read("zone_changes"))


def _months_to_load(raw_trips: DataFrame) -> list[str]:
    """Return the source file months, or one empty month if none, so tables are still created."""
    return increments.file_months(raw_trips) or [f"{MONTH.first:%Y-%m}"]
