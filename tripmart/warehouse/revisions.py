"""Revision history of daily trip counts and revenue, for point-in-time reporting.

A record takes effect on its received date, and a correction on its issue date. Instead of replaying
history day by day, each trip version emits a positive delta on its effective date and a negative
delta on the date it is superseded. The totals are running sums of those deltas.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from tripmart.functions import numbers
from tripmart.functions.numbers import MONEY_SUM
from tripmart.functions.sql import aggregate, with_sql_columns, literal
from tripmart.operators.ranking import first_per_group
from tripmart.period import Period
from tripmart.runtime import materialize
from tripmart.sources.store import Partitioning, Table, TableStore
from tripmart.warehouse.corrections import IS_KNOWN_KIND, IS_UPSERT, LATEST_FIRST_ORDER
from tripmart.warehouse.staging import valid_trips

REVENUE_REVISIONS = Table(
    "revenue_revisions",
    ("pickup_date", "known_on"),
    Partitioning("pickup_month", "year(pickup_date) * 100 + month(pickup_date)"),
    sorted_by=("pickup_date", "known_on"),
)


def revenue_revisions(raw: DataFrame, corrections: DataFrame) -> DataFrame:
    """Return a row per pickup date and ``known_on`` date when its valid trips or revenue changed.

    Each row holds the updated ``trips`` and ``revenue``, their deltas, and ``superseded_on`` (null
    for the current version). A correction takes precedence even if the original record arrives
    later. Records without ``received_at``, as in the legacy schema, are excluded.
    """
    dated_corrections = with_sql_columns(
        corrections.filter(IS_KNOWN_KIND), known_on="DATE(issued_at)"
    )
    # Only the latest correction of each day applies, so deduplicate to one row per trip and day.
    daily_corrections = first_per_group(
        dated_corrections, ["trip_id", "known_on"], LATEST_FIRST_ORDER
    )
    next_date_sql = "lead(known_on) OVER (PARTITION BY trip_id ORDER BY known_on)"
    correction_versions = materialize(
        with_sql_columns(daily_corrections, until=next_date_sql)
    )

    first_correction_dates = aggregate(
        correction_versions.groupBy("trip_id"), until="min(known_on)"
    )
    received = with_sql_columns(
        raw.filter("received_at IS NOT NULL"), known_on="DATE(received_at)"
    )
    originals = _select_trip_revenue(received).join(
        materialize(first_correction_dates), "trip_id", "left"
    )
    versions = originals.unionByName(
        _select_trip_revenue(correction_versions.filter(IS_UPSERT), "until")
    )

    trip_deltas = versions.filter("until IS NULL OR known_on < until").selectExpr(
        "pickup_date",
        "stack(2, known_on, 1, total, until, -1, -total) AS (known_on, step, total)",
    )
    daily_deltas = aggregate(
        trip_deltas.filter("known_on IS NOT NULL").groupBy("pickup_date", "known_on"),
        trips_change="sum(step)",
        revenue_change=numbers.sum_or_zero("total"),
    )
    window_sql = "OVER (PARTITION BY pickup_date ORDER BY known_on)"
    return daily_deltas.filter("trips_change <> 0 OR revenue_change <> 0").selectExpr(
        "pickup_date",
        "known_on",
        f"lead(known_on) {window_sql} AS superseded_on",
        f"sum(trips_change) {window_sql} AS trips",
        f"CAST(sum(revenue_change) {window_sql} AS {MONEY_SUM}) AS revenue",
        "trips_change",
        "revenue_change",
    )


def get_revenue_as_of(store: TableStore, period: Period, as_of: date) -> DataFrame:
    """Return a period's daily ``trips`` and ``revenue`` as of the end of the given date.

    Only the period's monthly partitions are read. Days with no data by that date are omitted.
    """
    versions = store.snapshot().read(REVENUE_REVISIONS, period.month_keys)
    return (
        versions.filter(
            f"pickup_date BETWEEN {literal(period.first)} AND {literal(period.last)}"
        )
        .filter(
            f"known_on <= {literal(as_of)} AND (superseded_on > {literal(as_of)}) IS NOT FALSE"
        )
        .select("pickup_date", "trips", "revenue")
        .orderBy("pickup_date")
    )


def _select_trip_revenue(trips: DataFrame, *extra_columns: str) -> DataFrame:
    valid = valid_trips(trips, "total_amount")
    return valid.selectExpr(
        "trip_id", "pickup_date", "total_amount AS total", "known_on", *extra_columns
    )
