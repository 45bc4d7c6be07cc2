"""Transform raw trips into processed trips for delivery by decoding codes and joining zones.

Steps are skipped when their input column is missing, so files with fewer columns are supported.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tripmart.functions import labels
from tripmart.functions.sql import aggregate, with_sql_columns, literal, look_up
from tripmart.operators.sampling import sample_exactly
from tripmart.operators.skew import join_lookup
from tripmart.schemas import (
    DROPOFF_LABELS,
    PICKUP_LABELS,
    PROCESSED_FIELDS,
    ZONE_LABELS,
)
from tripmart.sources.deliveries import TRIPS_PER_FILE, write_delivery
from tripmart.sources.trips import read_trips
from tripmart.sources.zones import read_zones

log = logging.getLogger(__name__)

LABELS_BY_LOCATION_COLUMN = {
    "pulocationid": PICKUP_LABELS,
    "dolocationid": DROPOFF_LABELS,
}

_MIN_TRIPS_PER_FILE = 10_000


@dataclass(frozen=True)
class Delivery:
    """The output path, sampled and prepared trips, and row counts of a CSV delivery."""

    path: str
    drawn: DataFrame
    prepared: DataFrame
    row_counts: dict[str, int]


def repair_zones(zones: DataFrame, outside: str = labels.OUTSIDE) -> DataFrame:
    """Set all three label columns of the two placeholder zones to the placeholder's name.

    The unknown zone is identified by its borough, and the out-of-city zone by its zone name.
    """
    placeholder = (
        f"CASE WHEN borough = '{labels.UNKNOWN}' THEN borough "
        f"WHEN zone_name = {literal(outside)} THEN zone_name END"
    )
    return with_sql_columns(
        zones, **{label: f"coalesce({placeholder}, {label})" for label in ZONE_LABELS}
    )


def sample_trips(trips: DataFrame, limit: int, seed: int) -> DataFrame:
    """Sample exactly ``limit`` trips, keyed on ``trip_id`` if present, otherwise on all columns."""
    key_columns = ["trip_id"] if "trip_id" in trips.columns else trips.columns
    return sample_exactly(trips, limit, seed, key_columns)


def drop_missing_passengers(trips: DataFrame) -> DataFrame:
    """Drop records with a null passenger count, which are also missing several other fields."""
    return trips.filter("passenger_count IS NOT NULL")


def decode_codes(trips: DataFrame, unmapped: str = labels.UNMAPPED) -> DataFrame:
    """Replace vendor, rate and payment codes with labels, using ``unmapped`` for unknown codes."""
    mappings = {
        name: mapping
        for name, mapping in labels.CODE_TABLES.items()
        if name in trips.columns
    }
    return with_sql_columns(
        trips,
        **{
            name: look_up(name, mapping, unmapped) for name, mapping in mappings.items()
        },
    )


def fill_store_flag(trips: DataFrame) -> DataFrame:
    """Default a null store-and-forward flag to ``N`` (sent immediately)."""
    if "store_and_fwd_flag" not in trips.columns:
        return trips
    return trips.fillna({"store_and_fwd_flag": "N"})


def attach_zones(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Join the three zone labels for pickup and dropoff. Unmatched location ids get nulls."""
    for join_key, label_columns in LABELS_BY_LOCATION_COLUMN.items():
        if join_key in trips.columns:
            lookup = zones.select("locationid", *ZONE_LABELS).toDF(
                join_key, *label_columns
            )
            trips = join_lookup(trips, lookup, [join_key])
    return trips


def prepare_trips(
    trips: DataFrame, zones: DataFrame, unmapped: str = labels.UNMAPPED
) -> DataFrame:
    """Process raw trips with the repaired zone lookup, selecting the id and delivery columns."""
    decoded = fill_store_flag(decode_codes(drop_missing_passengers(trips), unmapped))
    prepared = attach_zones(decoded, zones)
    available_columns = set(prepared.columns)
    return prepared.select(
        *(name for name in ("trip_id", *PROCESSED_FIELDS) if name in available_columns)
    )


def deliver_trips(
    spark: SparkSession,
    trip_paths: Sequence[str],
    zone_path: str,
    output_dir: str,
    *,
    limit: int | None = None,
    seed: int = 0,
    outside: str = labels.OUTSIDE,
    unmapped: str = labels.UNMAPPED,
) -> Delivery:
    """Prepare trip files and write them as a new CSV delivery in ``output_dir``.

    If ``limit`` is set, that many raw trips are sampled to produce a small delivery for test loads.
    Sampling runs before filtering, so fewer rows may be written.
    """
    trips = read_trips(spark, *trip_paths)
    sampled = trips if limit is None else sample_trips(trips, limit, seed)
    prepared = prepare_trips(
        sampled, repair_zones(read_zones(spark, zone_path), outside), unmapped
    )
    counts = aggregate(
        sampled, drawn="count(*)", written="count(passenger_count)"
    ).first()
    # Target one file per core so the delivery can be loaded in parallel.
    rows_per_core = counts.written // spark.sparkContext.defaultParallelism + 1
    rows_per_file = min(max(rows_per_core, _MIN_TRIPS_PER_FILE), TRIPS_PER_FILE)
    path = write_delivery(prepared, output_dir, trips_per_file=rows_per_file)

    row_counts = {
        "read": counts.drawn if sampled is trips else trips.count(),
        "drawn": counts.drawn,
        "dropped": counts.drawn - counts.written,
        "written": counts.written,
    }
    log.info("Wrote delivery %s; rows: %s", path, row_counts)
    return Delivery(path, sampled, prepared, row_counts)
