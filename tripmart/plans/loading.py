"""Queries that read, prepare and stage trips, and build the star schema."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from tripmart.functions import clock, labels
from tripmart.functions.sql import aggregate, with_sql_columns
from tripmart.operators.skew import join_lookup
from tripmart.plans import defaults
from tripmart.plans.inputs import Inputs, create_store
from tripmart.runtime import checkpoint, materialize_job, work_folder
from tripmart.schemas import DROPOFF_LABELS, NUMERIC_COLUMNS, PICKUP_LABELS
from tripmart.sources.deliveries import read_line_table
from tripmart.sources.store import Table
from tripmart.warehouse import dimensions, facts, load, model, prepare, staging
from tripmart.warehouse.star import Warehouse

log = logging.getLogger(__name__)


def repair_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the zone lookup with the labels of its two placeholder zones filled in."""
    return prepare.repair_zones(Inputs(spark, data_dir).lookup())


def read_trip_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read trips from the current and legacy file layouts into a single schema."""
    return Inputs(spark, data_dir).history().drop("received_at")


def decode_trip_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw trip's vendor, rate and payment labels and store-and-forward flag."""
    decoded = prepare.fill_store_flag(
        prepare.decode_codes(Inputs(spark, data_dir).raw())
    )
    renamed = decoded.withColumnsRenamed(staging.CODE_LABELS)
    return renamed.select(
        "trip_id", *staging.CODE_LABELS.values(), "store_and_fwd_flag"
    )


def prepare_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all raw trips as a processed CSV delivery and return its typed rows."""
    return _write_delivery(spark, data_dir, limit=None).prepared


def prepare_trip_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a fixed-size random sample as a trial delivery and flag which trips were kept."""
    delivery = _write_delivery(spark, data_dir, limit=defaults.SAMPLE_TRIPS)
    sampled = delivery.drawn.selectExpr(
        "trip_id", "passenger_count IS NOT NULL AS kept"
    )
    written = delivery.prepared.selectExpr(
        "trip_id", "vendorid vendor_name", "pu_zone", "do_zone"
    )
    return sampled.join(written, "trip_id", "left")


def read_processed_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse another operator's CSV lines into 24 string columns, flagging malformed lines."""
    return read_line_table(spark, Inputs(spark, data_dir).path("processed_lines"))


def stage_processed_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast string columns, fill defaults, derive measures and save trips with valid timestamps."""
    processed = Inputs(spark, data_dir).read("processed_trips")
    staged = staging.stage_processed_trips(processed, keep=["record_id"])
    return _save_table(model.STG_TRIP, staged).drop("has_airport_fee")


def stage_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean raw trips, save the valid ones and return them without the derived columns."""
    return _save_table(
        model.STG_TRIP, Inputs(spark, data_dir).staged().drop("has_airport_fee")
    ).select(
        "trip_id",
        "pickup_dt",
        "dropoff_dt",
        "vendor_name",
        "passenger_count",
        "rate_code_desc",
        "payment_type_desc",
        "store_and_forward",
        *NUMERIC_COLUMNS,
        *PICKUP_LABELS,
        *DROPOFF_LABELS,
    )


def trip_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid trip's derived calendar keys, passenger group, flags and measures."""
    staged = Inputs(spark, data_dir).pickups()
    flags = (flag for flag in model.FLAGS if flag != "store_and_forward")
    return staged.select(
        "trip_id",
        *staging.CALENDAR_KEYS,
        "passenger_group_code",
        *flags,
        *model.MEASURES,
    )


def rejected_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the raw trips that the load rejects and return each with its rejection reason."""
    quarantined = _save_table(
        staging.QUARANTINE, staging.rejected_trips(Inputs(spark, data_dir).raw())
    )
    return quarantined.select("trip_id", "reason", "vendorid", "file_month", "seconds")


def surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive staging and fact surrogate keys to trips in load order."""
    return materialize_job(
        spark, lambda: staging.assign_surrogate_keys(Inputs(spark, data_dir).raw())
    )


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the date dimension, spanning the first pickup to the last dropoff."""
    trips = staging.with_calendar_keys(_read_valid_trips(spark, data_dir))
    return _save_table(model.DIM_DATE, dimensions.dim_date(trips))


def dim_time_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the time-of-day dimension and return it with pickup and dropoff counts per minute."""
    trip_events = _read_valid_trips(spark, data_dir).selectExpr(
        "stack(2, pickup_second, true, dropoff_second, false) AS (second, is_pickup)"
    )
    counts = aggregate(
        with_sql_columns(trip_events, time_key=clock.time_key("second")).groupBy(
            "time_key"
        ),
        pickups="count_if(is_pickup)",
        dropoffs="count_if(NOT is_pickup)",
    )
    time_dim = _save_table(model.DIM_TIME_OF_DAY, dimensions.dim_time_of_day(spark))
    return time_dim.join(counts, "time_key", "left").fillna(0, ["pickups", "dropoffs"])


def dim_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and save the vendor dimension from valid trips."""
    trips = staging.with_code_labels(_read_valid_trips(spark, data_dir))
    return _save_table(model.DIM_VENDOR, dimensions.dim_vendor(trips))


def dim_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the pickup and dropoff locations of valid trips, warning on location ID collisions."""
    trips = Inputs(spark, data_dir).staged(measures=())
    members = _save_table(model.DIM_LOCATION, dimensions.dim_location(trips))
    for member in dimensions.find_location_id_collisions(members).toLocalIterator():
        log.warning("Location id is not unique: %s", member.asDict())
    return members


def dim_rate_and_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the rate code and payment type dimensions and return the union of their members."""
    codes = _read_valid_trips(spark, data_dir).select(*staging.CODE_LABELS).distinct()
    decoded = staging.with_code_labels(checkpoint(codes))
    with create_store(spark, "dimensions").update() as txn:
        rates = txn.write(model.DIM_RATE_CODE, dimensions.dim_rate_code(decoded))
        payments = txn.write(
            model.DIM_PAYMENT_TYPE, dimensions.dim_payment_type(decoded)
        )
    members = rates.selectExpr("'rate_code'", "*").union(
        payments.selectExpr("'payment_type'", "*")
    )
    return members.toDF("dimension", "member_key", "description")


def dim_passenger_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the passenger group dimension and return its five groups with their trip counts."""
    join_key = "passenger_group_code"
    trips = with_sql_columns(
        _read_valid_trips(spark, data_dir),
        **{join_key: labels.passenger_group("passenger_count")},
    )
    counts = aggregate(trips.groupBy(join_key), trips="count(*)")
    groups = _save_table(
        model.DIM_PASSENGER_GROUP, dimensions.dim_passenger_group(spark)
    )
    return groups.join(counts, join_key, "left").selectExpr(
        *groups.columns, "nvl(trips, 0) AS trips"
    )


def dim_trip_characteristics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the observed combinations of the four trip flags as a junk dimension."""
    members = dimensions.dim_trip_characteristics(Inputs(spark, data_dir).pickups())
    return _save_table(model.DIM_TRIP_CHARACTERISTICS, members)


def fact_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and validate the trip fact table and return it joined to its dimension attributes."""
    store = create_store(spark, "trip-mart")
    load.load_trip_fact(store, Inputs(spark, data_dir).staged())
    mart = Warehouse(store.snapshot())
    fact = mart.read(model.FACT_TRIP)
    enriched = mart.labelled(
        fact,
        model.VENDOR,
        model.RATE_CODE,
        model.PAYMENT_TYPE,
        model.TRIP_CHARACTERISTICS,
    )
    location_ids = mart.read(model.DIM_LOCATION).select("location_key", "location_id")
    for role in (model.PICKUP_LOCATION, model.DROPOFF_LOCATION):
        enriched = join_lookup(
            enriched, location_ids.toDF(role.key, f"{role.name}_id"), [role.key]
        )
    return enriched.selectExpr(
        *fact.columns,
        "vendor_name",
        "pickup_location_id",
        "dropoff_location_id",
        "rate_code_desc",
        "payment_type_desc",
        *model.FLAGS,
    )


def fact_daily_zone_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and validate the daily fact table and return its rows with dimension labels."""
    store = create_store(spark, "daily-mart")
    load.load_daily_fact(store, Inputs(spark, data_dir).staged(facts.SUMMED_MEASURES))
    mart = Warehouse(store.snapshot())
    return mart.labelled_cells(mart.read(model.FACT_DAILY))


def load_warehouse_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the full star schema from delivered CSV lines and return each table's control totals."""
    path = work_folder(spark, "warehouse")
    lines_path = Inputs(spark, data_dir).path("processed_lines")
    load.load_warehouse_from_csv(spark, [lines_path], path, input_format="lines")
    return Warehouse.open(spark, path).summary()


def build_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw trips into the star schema via CSV and return each table's control totals."""
    inputs = Inputs(spark, data_dir)
    path = work_folder(spark, "warehouse")
    load.build_warehouse(
        spark, [inputs.path("raw_trips")], inputs.path("taxi_zones"), path
    )
    return Warehouse.open(spark, path).summary()


def _read_valid_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.valid_trips(Inputs(spark, data_dir).raw())


def _save_table(table: Table, rows: DataFrame) -> DataFrame:
    return create_store(rows.sparkSession, table.name).save(table, rows)


def _write_delivery(
    spark: SparkSession, data_dir: str, limit: int | None
) -> prepare.Delivery:
    inputs = Inputs(spark, data_dir)
    return prepare.deliver_trips(
        spark,
        [inputs.path("raw_trips")],
        inputs.path("taxi_zones"),
        work_folder(spark, "deliveries"),
        limit=limit,
        seed=defaults.SEED,
    )
