"""Settle received records to identify the trips that generated revenue.

Each record gets the first matching outcome and is excluded from the rules that follow:

- ``withdrawn``: deleted by the vendor's latest correction.
- ``rejected``: fails staging validation after corrections are applied.
- ``duplicate``: another record of the same trip has a lower id.
- ``reversed``: a matched refund, or the charge it cancels.
- ``open_refund``: a refund with no matching charge.
- ``settled``: all remaining records.

The rules return only small sets of matched ids, which are joined to full records once for writing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame

from tripmart.analytics.billing import match_refunds, near_duplicate_trips
from tripmart.functions import numbers
from tripmart.functions.sql import aggregate, with_sql_columns
from tripmart.operators.pruning import build_id_predicate
from tripmart.runtime import materialize, run_concurrently, temporary_results
from tripmart.schemas import RAW_TRIPS
from tripmart.sources.store import Snapshot, Table, TableStore
from tripmart.warehouse.corrections import IS_UPSERT, get_latest_corrections
from tripmart.warehouse.staging import rejected_trips, staged_number_sql, valid_trips

SETTLED_TRIPS = Table("settled_trips", ("trip_id",))
UNSETTLED_TRIPS = Table("settlement_quarantine", ("trip_id",))
OUTCOME_TOTALS = Table("outcome_totals", ("outcome",))


def settle_trips(
    store: TableStore, raw: DataFrame, corrections: DataFrame, max_drift: int = 60
) -> DataFrame:
    """Overwrite the settlement tables and return ``records`` and ``amount`` totals per outcome.

    Settled trips and open refunds are stored with the raw trip schema. All other records are
    quarantined in full with their ``outcome``, the ``other_trip_id`` they duplicate or offset, and
    any rejection ``reason``. The three tables are published atomically.
    """
    with temporary_results(store.spark), store.update() as transaction:
        corrected, withdrawn = _apply_corrections(raw.select(*RAW_TRIPS), corrections)
        excluded_ids = _find_duplicates_and_reversals(corrected, max_drift)
        settled = (
            valid_trips(corrected)
            .join(excluded_ids, "trip_id", "left_anti")
            .select(*RAW_TRIPS)
        )
        quarantine_dfs = (
            corrected.join(excluded_ids, "trip_id"),
            with_sql_columns(rejected_trips(corrected), outcome="'rejected'").drop(
                "seconds"
            ),
            with_sql_columns(withdrawn, outcome="'withdrawn'"),
        )
        quarantine = reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
            quarantine_dfs,
        )
        writes = {
            "kept": lambda: transaction.write(SETTLED_TRIPS, settled),
            "others": lambda: transaction.write(UNSETTLED_TRIPS, quarantine),
        }
        run_concurrently(store.spark, writes)
        amount_sql = numbers.sum_or_zero("total_amount")
        totals = aggregate(
            ledger(transaction).groupBy("outcome"),
            records="count(*)",
            amount=amount_sql,
        )
        return transaction.write(OUTCOME_TOTALS, totals)


def ledger(snapshot: Snapshot) -> DataFrame:
    """Return each record's ``outcome``, ``other_trip_id`` and staged ``total_amount``."""
    amount_sql = f"{staged_number_sql('total_amount')} AS total_amount"
    settled = with_sql_columns(
        snapshot.read(SETTLED_TRIPS).selectExpr("trip_id", amount_sql),
        outcome="IF(total_amount < 0, 'open_refund', 'settled')",
    )
    quarantine = snapshot.read(UNSETTLED_TRIPS)
    unsettled = quarantine.selectExpr("trip_id", "outcome", "other_trip_id", amount_sql)
    return unsettled.unionByName(settled, allowMissingColumns=True)


def get_settled_folder(store: TableStore) -> str:
    """Return the settled trips directory, a valid input for any job that reads raw trip files."""
    (folder,) = store.snapshot().parts(SETTLED_TRIPS)
    return f"{store.path}/{SETTLED_TRIPS.name}/{folder}"


def _apply_corrections(
    raw: DataFrame, corrections: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Apply the latest corrections and return the resulting trips and the withdrawn raw records.

    Updated trips keep their arrival metadata. Inserted trips derive it from ``issued_at``.
    """
    latest_corrections = materialize(get_latest_corrections(corrections))
    change_kinds = latest_corrections.select("trip_id", "change_kind")
    originals = materialize(
        raw.filter(build_id_predicate(latest_corrections, "trip_id")).join(
            change_kinds, "trip_id"
        )
    )
    arrival_metadata = originals.select("trip_id", "file_month", "received_at")
    upserts = with_sql_columns(
        latest_corrections.filter(IS_UPSERT).join(arrival_metadata, "trip_id", "left"),
        file_month="nvl(file_month, date_format(DATE(issued_at), 'yyyy-MM'))",
        received_at="nvl(received_at, issued_at)",
    )
    corrected = raw.join(change_kinds, "trip_id", "left_anti").unionByName(
        upserts.select(*RAW_TRIPS)
    )
    return materialize(corrected), originals.filter(f"NOT {IS_UPSERT}").select(
        *RAW_TRIPS
    )


def _find_duplicates_and_reversals(trips: DataFrame, max_drift: int) -> DataFrame:
    duplicate_trips = near_duplicate_trips(trips, max_drift).filter("is_surplus")
    duplicates = materialize(
        duplicate_trips.selectExpr(
            "trip_id", "group_id AS other_trip_id", "'duplicate' AS outcome"
        )
    )
    refunds = match_refunds(trips.join(duplicates, "trip_id", "left_anti"))
    symmetric_pairs_sql = (
        "stack(2, refund_trip_id, charge_trip_id, charge_trip_id, refund_trip_id)"
    )
    reversals = refunds.filter("charge_trip_id IS NOT NULL").selectExpr(
        symmetric_pairs_sql, "'reversed'"
    )
    return materialize(duplicates.union(reversals))
