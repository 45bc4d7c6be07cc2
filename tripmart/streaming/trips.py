"""Streaming jobs that incrementally update warehouse tables."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tripmart.functions import clock
from tripmart.operators.constraints import count_violations
from tripmart.runtime import materialize, run_concurrently
from tripmart.schemas import DROPOFF_LABELS, PICKUP_LABELS, TRIP_FIELDS
from tripmart.sources.store import Draft, Partitioning, Table, TableStore
from tripmart.streaming.feeds import start_store_sink
from tripmart.warehouse import facts, model, staging

log = logging.getLogger(__name__)

LIVE_TRIPS = Table("live_trips", ("trip_id",))
LIVE_DAILY_FACT = Table(
    "live_daily_fact", facts.CELL_LABEL_COLUMNS, model.BY_CELL_MONTH
)
CELL_MINUTES = Table(
    "cell_minutes", partitioning=model.BY_CELL_DAY, sorted_by=PICKUP_LABELS
)
DISTINCT_TRIPS = Table(
    "distinct_trips",
    partitioning=Partitioning(
        "pickup_day", f"nvl({clock.date_key('tpep_pickup_datetime')}, 0)"
    ),
    sorted_by=("tpep_pickup_datetime",),
)

LIVE_TRIP_COLUMNS = (
    "trip_id",
    "pickup_dt",
    "dropoff_dt",
    "pickup_date_key",
    "vendor_name",
    "payment_type_desc",
    *PICKUP_LABELS,
    *DROPOFF_LABELS,
    "is_airport_trip",
    "trip_duration_minutes",
    "total_amount",
)


def stream_trip_load(
    raw: DataFrame,
    zones: DataFrame,
    store: TableStore,
    *,
    columns: Sequence[str] = LIVE_TRIP_COLUMNS,
    every: str | None = None,
) -> StreamingQuery:
    """Append the staged ``columns`` of valid trips to the live table and quarantine rejected trips.

    Both tables are committed atomically, so every version accounts for every row read.
    """

    def process_batch(draft: Draft, batch: DataFrame) -> None:
        valid = staging.stage_trips(batch, zones).selectExpr(*columns)
        rejected = staging.rejected_trips(batch)
        writes = {
            "valid": lambda: draft.append(LIVE_TRIPS, valid),
            "rejected": lambda: draft.append(staging.QUARANTINE, rejected),
        }
        run_concurrently(draft.spark, writes)

    return start_store_sink(store, "trip_load", raw, process_batch, every=every)


def stream_daily_fact(
    raw: DataFrame, zones: DataFrame, store: TableStore, *, every: str | None = None
) -> StreamingQuery:
    """Incrementally update the daily fact, with no cutoff for late-arriving trips.

    Peaks are not additive, so a second table stores per-minute totals, at most 1,440 rows per cell.
    Each batch is merged into the totals for its days, and the affected cells are recomputed from
    them. Earlier trips are never reread. Sums that overflow their column are logged.
    """
    cell_key = list(facts.CELL_LABEL_COLUMNS)

    def process_batch(draft: Draft, batch: DataFrame) -> None:
        minute_totals = facts.minute_totals(batch, cell_key)
        if CELL_MINUTES in draft:
            incoming = materialize(minute_totals)
            days = model.BY_CELL_DAY.values_in(incoming)
            merged = facts.merge_minute_totals(
                incoming.union(draft.read(CELL_MINUTES, days)), cell_key
            )
            stored = draft.replace_partitions(CELL_MINUTES, days, merged)
            minute_totals = stored.join(
                incoming.select(*cell_key).distinct(), cell_key, "left_semi"
            )
        else:
            minute_totals = draft.write(CELL_MINUTES, minute_totals)
        changed = draft.upsert(
            LIVE_DAILY_FACT, facts.roll_up_minute_totals(minute_totals, cell_key)
        )
        for name, null_count in (
            count_violations(changed, {}, facts.DAILY_MEASURES).first().asDict().items()
        ):
            if null_count:
                log.warning(
                    "%s.%s: %d values are missing",
                    LIVE_DAILY_FACT.name,
                    name,
                    null_count,
                )

    trips = staging.stage_pickups(raw, zones).select(
        *staging.CALENDAR_KEYS,
        "vendor_name",
        *PICKUP_LABELS,
        *(measure for measure, _ in facts.DAILY_SUMS.values()),
    )
    return start_store_sink(store, "daily_fact", trips, process_batch, every=every)


def stream_distinct_trips(
    raw: DataFrame, store: TableStore, *, every: str | None = None
) -> StreamingQuery:
    """Deduplicate trips on all twenty fields, appending only the first occurrence.

    Duplicates can arrive arbitrarily late, so the stored table is used instead of an unbounded
    state store. Duplicates within a batch are combined map-side before the shuffle. Earlier records
    are looked up by hash in the batch's pickup-day partitions; only matches are compared in full.
    """
    # Struct comparison is null-safe for the individual fields.
    record = f"struct({', '.join(TRIP_FIELDS)}) AS record"

    def process_batch(draft: Draft, batch: DataFrame) -> None:
        new_trips = batch.distinct().selectExpr("*", "xxhash64(*) AS digest")
        if DISTINCT_TRIPS in draft:
            new_trips = materialize(new_trips)
            matches = draft.matching(
                DISTINCT_TRIPS, new_trips, on=["digest"]
            ).selectExpr("digest", record)
            unseen = new_trips.selectExpr("digest", record).join(
                matches, matches.columns, "left_anti"
            )
            new_trips = unseen.select("record.*", "digest")
        draft.append(DISTINCT_TRIPS, new_trips)

    return start_store_sink(
        store,
        "distinct_trips",
        raw.selectExpr(*TRIP_FIELDS),
        process_batch,
        every=every,
    )


def distinct_trips(store: TableStore) -> DataFrame:
    """Return the twenty fields of every distinct trip record seen so far."""
    return store.read(DISTINCT_TRIPS).drop("digest")
