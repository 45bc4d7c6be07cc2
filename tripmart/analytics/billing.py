"""Billing audits: total reconciliation, refund matching, fare outliers and near-duplicate trips."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame

from tripmart.functions import numbers
from tripmart.functions.sql import aggregate, with_sql_columns
from tripmart.operators.intervals import (
    merge_spans,
    time_slot_sql,
    aggregate_slot_spans,
    explode_chain_slots,
)
from tripmart.operators.numbering import freeze_order, number_rows
from tripmart.operators.running import exact_quantiles
from tripmart.operators.skew import join_lookup, salt_sql
from tripmart.runtime import materialize
from tripmart.schemas import AMOUNT_COLUMNS, LOCATION_ID_COLUMNS
from tripmart.warehouse.staging import valid_trips

_SALT = salt_sql("trip_id")


def total_amount_audit(raw: DataFrame) -> DataFrame:
    """Reconcile trip totals against the sum of their components, per vendor and payment type."""
    component_sum = " + ".join(
        column for column in AMOUNT_COLUMNS if column != "total_amount"
    )
    trips = with_sql_columns(
        valid_trips(raw, *AMOUNT_COLUMNS), gap=f"total_amount - ({component_sum})"
    )
    return aggregate(
        trips.groupBy("vendorid", "payment_type"),
        trips="count(*)",
        overbilled="count_if(gap > 0)",
        underbilled="count_if(gap < 0)",
        net_gap=numbers.sum_or_zero("gap"),
        largest_gap="CAST(coalesce(max(abs(gap)), 0) AS DECIMAL(14,2))",
    )


def match_refunds(raw: DataFrame) -> DataFrame:
    """Match each refund to the charge it reverses, or to null if no unmatched charge remains.

    Among trips with the same vendor, times, route and absolute total, the nth refund matches the
    nth charge. Rows are sorted and numbered globally, with each ride's charges before its refunds,
    so matches are joined by row offset and no single task has to hold all records of a ride.
    """
    ride_fields = (
        "vendorid",
        "pickup_second",
        "dropoff_second",
        *LOCATION_ID_COLUMNS,
        "abs(total_amount) AS size",
    )
    trips = (
        valid_trips(raw, "total_amount")
        .filter("total_amount <> 0")
        .selectExpr(
            "trip_id", "total_amount", f"struct({', '.join(ride_fields)}) AS ride"
        )
    )
    trips = with_sql_columns(
        trips, digest="xxhash64(ride)", is_refund="total_amount < 0", salt=_SALT
    )
    refund_hashes = materialize(trips.filter("is_refund").select("digest").distinct())
    candidates = materialize(join_lookup(trips, refund_hashes, ["digest"], "left_semi"))
    sorted_candidates = freeze_order(
        candidates, "digest", "ride", "is_refund", "trip_id"
    )
    numbered = number_rows(sorted_candidates, "place")

    salted_keys = ["digest", "ride", "salt"]
    charge_counts = with_sql_columns(
        aggregate(candidates.groupBy(*salted_keys), charges="count_if(NOT is_refund)"),
        charges="sum(charges) OVER (PARTITION BY digest, ride)",
    )
    refunds = numbered.filter("is_refund").join(charge_counts, salted_keys)
    charges = numbered.filter("NOT is_refund").selectExpr(
        "place", "trip_id AS charge_trip_id"
    )
    return (
        with_sql_columns(refunds, place="place - charges")
        .join(charges, "place", "left")
        .selectExpr("trip_id AS refund_trip_id", "charge_trip_id", "total_amount")
    )


def fare_outliers(
    raw: DataFrame, min_group_size: int = 20, iqr_multiplier: float = 3
) -> DataFrame:
    """Return trips whose fare is more than ``iqr_multiplier`` IQRs below Q1 or above Q3.

    Trips are grouped by rate code and distance in whole miles. Groups with fewer than
    ``min_group_size`` trips are skipped.
    """
    group_keys = ["ratecodeid", "miles"]
    metered_trips = valid_trips(raw, "fare_amount", "trip_distance").filter(
        "ratecodeid IS NOT NULL AND fare_amount > 0 AND trip_distance > 0"
    )
    trips = with_sql_columns(metered_trips, miles="BIGINT(trip_distance)")
    quartiles = {"q1": Fraction(1, 4), "q3": Fraction(3, 4)}
    group_stats = exact_quantiles(trips, group_keys, "fare_amount", quartiles, 1000)
    trips_with_stats = join_lookup(
        trips,
        materialize(group_stats.filter(f"size >= {min_group_size}")),
        group_keys,
        "inner",
    )
    margin = f"{iqr_multiplier} * (q3 - q1)"
    return trips_with_stats.filter(
        f"fare_amount NOT BETWEEN q1 - {margin} AND q3 + {margin}"
    ).selectExpr(
        "trip_id",
        "fare_amount",
        "q1",
        "q3",
        "size AS group_trips",
        "IF(fare_amount > q3, 'high', 'low') AS side",
    )


def near_duplicate_trips(raw: DataFrame, max_drift: int = 60) -> DataFrame:
    """Group near-duplicate records of a ride that a meter resent with clock drift.

    Trips with the same vendor, route, distance and total are linked if their pickups are at most
    ``max_drift`` seconds apart, and each connected component is a group. This is equivalent to
    sessionizing by pickup time, so no pairwise comparison is needed. Sessions are built per day
    and merged across day boundaries, so a key that recurs throughout the history is not
    processed by a single task.
    """
    ride_keys = ["total_amount", "trip_distance", *LOCATION_ID_COLUMNS, "vendorid"]
    trips = valid_trips(raw, "total_amount", "trip_distance")
    partial_aggs = {"group_size": "count(*)", "group_id": "min(trip_id)"}
    spans = aggregate_slot_spans(
        trips, ride_keys, "pickup_second", max_drift, partial_aggs
    )
    merge_aggs = {"group_size": "sum", "group_id": "min"}
    duplicate_groups = merge_spans(
        spans, ride_keys, max_drift, merge_aggs, having="group_size > 1"
    )

    # Use a struct as a null-safe join key: null fields compare equal inside structs.
    ride_key_expr = f"struct({', '.join(ride_keys)}) AS ride"
    groups_by_slot = materialize(
        explode_chain_slots(duplicate_groups, max_drift).selectExpr(
            "slot", ride_key_expr, *merge_aggs
        )
    )
    trips_by_slot = trips.selectExpr(
        "trip_id", f"{time_slot_sql('pickup_second', max_drift)} AS slot", ride_key_expr
    )
    return join_lookup(
        trips_by_slot, groups_by_slot, ["slot", "ride"], "inner"
    ).selectExpr(
        "trip_id", "group_id", "group_size", "trip_id <> group_id AS is_surplus"
    )
