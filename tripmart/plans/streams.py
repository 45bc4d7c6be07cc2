"""Queries that run a stream over all available input and return its output table."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from tripmart.plans.inputs import Inputs, create_store
from tripmart.streaming import corrections, demand, trips

log = logging.getLogger(__name__)


def stream_trip_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage incoming trip files exactly once, quarantining invalid rows."""
    inputs = Inputs(spark, data_dir)
    store = create_store(spark, "stream")
    trips.stream_trip_load(
        inputs.stream("raw_trips"), inputs.zones(), store
    ).awaitTermination()
    return store.read(trips.LIVE_TRIPS)


def stream_daily_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the daily fact table from the trip stream, including late-arriving trips."""
    inputs = Inputs(spark, data_dir)
    store = create_store(spark, "stream")
    trips.stream_daily_fact(
        inputs.stream("raw_trips"), inputs.zones(), store
    ).awaitTermination()
    return store.read(trips.LIVE_DAILY_FACT)


def stream_distinct_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate resent records in the trip stream to avoid double-counting revenue."""
    inputs = Inputs(spark, data_dir)
    store = create_store(spark, "stream")
    trips.stream_distinct_trips(inputs.stream("raw_trips"), store).awaitTermination()
    return trips.distinct_trips(store)


def stream_zone_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate demand per zone over a one-hour window that slides every 15 minutes."""
    inputs = Inputs(spark, data_dir)
    store = create_store(spark, "stream")
    demand.stream_zone_demand(inputs.stream("raw_trips"), store).awaitTermination()
    log.info("%d trips were not timely", demand.count_out_of_bounds_trips(store))
    return demand.zone_demand(store)


def stream_pickup_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the trip stream into bursts of consecutive pickups per zone."""
    inputs = Inputs(spark, data_dir)
    store = create_store(spark, "stream")
    demand.stream_pickup_bursts(inputs.stream("raw_trips"), store).awaitTermination()
    return store.read(demand.PICKUP_BURSTS)


def stream_latest_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest correction for each trip."""
    stream = Inputs(spark, data_dir).stream("trip_corrections")
    store = create_store(spark, "stream")
    corrections.stream_latest_corrections(stream, store).awaitTermination()
    return store.read(corrections.LATEST_CORRECTIONS)


def stream_correction_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join streaming restatements to streaming trips and compute the change in revenue."""
    inputs = Inputs(spark, data_dir)
    store = create_store(spark, "stream")
    streams = inputs.stream("raw_trips"), inputs.stream("trip_corrections")
    corrections.stream_correction_matches(*streams, store).awaitTermination()
    return corrections.correction_matches(store)
