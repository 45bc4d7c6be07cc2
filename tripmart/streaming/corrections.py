"""Streaming jobs for the correction feed, which has duplicate and out-of-order messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tripmart.functions.sql import aggregate, with_sql_columns
from tripmart.operators.skew import join_lookup
from tripmart.runtime import materialize
from tripmart.sources.store import Draft, TableStore
from tripmart.streaming.feeds import start_store_sink
from tripmart.warehouse.corrections import IS_KNOWN_KIND, IS_UPSERT
from tripmart.warehouse.model import trip_keyed_table
from tripmart.warehouse.staging import staged_number_sql

SEEN_CORRECTIONS = trip_keyed_table("seen_corrections", "correction_id")
LATEST_CORRECTIONS = trip_keyed_table("latest_corrections")
RECEIVED_TOTALS = trip_keyed_table("received_totals")
CORRECTION_MATCHES = trip_keyed_table("correction_matches", "correction_id")


def stream_latest_corrections(
    corrections: DataFrame, store: TableStore, *, every: str | None = None
) -> StreamingQuery:
    """Maintain the latest correction and the distinct correction count for each corrected trip."""
    messages = corrections.filter(IS_KNOWN_KIND).selectExpr(
        "trip_id",
        "correction_id",
        "issued_at",
        f"NOT {IS_UPSERT} AS is_deleted",
        f"IF({IS_UPSERT}, total_amount, NULL) AS total_amount",
    )

    def process_batch(draft: Draft, batch: DataFrame) -> None:
        new_messages = batch.distinct()
        if SEEN_CORRECTIONS in draft:
            seen = draft.matching(SEEN_CORRECTIONS, batch)
            new_messages = new_messages.join(
                seen, list(SEEN_CORRECTIONS.key), "left_anti"
            )
        states = with_sql_columns(
            draft.append(SEEN_CORRECTIONS, new_messages), corrections="1L"
        )
        if LATEST_CORRECTIONS in draft:
            states = states.unionByName(draft.matching(LATEST_CORRECTIONS, states))
        latest = aggregate(
            states.groupBy("trip_id"),
            winner="max(struct(issued_at, correction_id, is_deleted, total_amount))",
            corrections="sum(corrections)",
        )
        flattened = latest.select("trip_id", "winner.*", "corrections")
        draft.upsert(
            LATEST_CORRECTIONS, flattened.select(*batch.columns, "corrections")
        )

    return start_store_sink(
        store, "latest_corrections", messages, process_batch, every=every
    )


def stream_correction_matches(
    raw: DataFrame,
    corrections: DataFrame,
    store: TableStore,
    *,
    days_before: int = 1,
    days_after: int = 7,
    every: str | None = None,
) -> StreamingQuery:
    """Match upsert corrections to their trips, regardless of arrival order.

    A correction matches if issued between ``days_before`` days before and ``days_after`` days after
    its trip was received. It is stored immediately, even if unmatched, and re-evaluated when its
    trip arrives. A stream-stream outer join would delay it until the watermark and drop late trips.
    """
    trips = raw.selectExpr(
        "trip_id", "received_at", f"{staged_number_sql('total_amount')} old_total"
    )
    upserts = corrections.filter(IS_UPSERT).selectExpr(
        "correction_id",
        "trip_id",
        "issued_at",
        f"{staged_number_sql('total_amount')} AS new_total",
    )
    in_match_window = (
        f"issued_at - received_at BETWEEN INTERVAL '{-days_before}' DAY "
        f"AND INTERVAL '{days_after}' DAY"
    )

    def process_batch(draft: Draft, batch: DataFrame) -> None:
        new_trips = draft.append(
            RECEIVED_TOTALS,
            batch.filter("correction_id IS NULL").select(*trips.columns),
        )
        pending = batch.filter("correction_id IS NOT NULL").select(*upserts.columns)
        if CORRECTION_MATCHES in draft:
            stored_corrections = draft.matching(
                CORRECTION_MATCHES, new_trips, on=["trip_id"]
            )
            pending = pending.union(stored_corrections.select(*upserts.columns))
        pending = materialize(pending.distinct())
        joined = join_lookup(
            pending, materialize(draft.matching(RECEIVED_TOTALS, pending)), ["trip_id"]
        )
        match_results = joined.selectExpr(
            *upserts.columns,
            f"({in_match_window}) IS TRUE AS matched",
            f"IF({in_match_window}, old_total, NULL) AS old_total",
        )
        draft.upsert(CORRECTION_MATCHES, match_results)

    events = trips.unionByName(upserts, allowMissingColumns=True)
    return start_store_sink(
        store, "correction_matches", events, process_batch, every=every
    )


def correction_matches(store: TableStore) -> DataFrame:
    """Return the stored upsert corrections, with the revenue change for those that matched."""
    return store.read(CORRECTION_MATCHES).selectExpr(
        "correction_id",
        "trip_id",
        "matched",
        "old_total",
        "new_total",
        "new_total - old_total AS total_change",
    )
