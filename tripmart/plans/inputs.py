"""Input table readers and the output store for the named queries."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tripmart import schemas
from tripmart.period import Period
from tripmart.runtime import work_folder
from tripmart.sources.store import TableStore
from tripmart.sources.trips import read_trip_history
from tripmart.sources.zones import read_zones
from tripmart.streaming.feeds import read_feed
from tripmart.warehouse.model import MEASURES
from tripmart.warehouse.prepare import repair_zones
from tripmart.warehouse.staging import (
    filter_by_pickup_period,
    stage_pickups,
    stage_trips,
)

_INPUT_SCHEMAS = {
    "raw_trips": schemas.RAW_TRIPS,
    "trip_corrections": schemas.TRIP_CORRECTIONS,
    "zone_changes": schemas.ZONE_CHANGES,
    "processed_trips": schemas.PROCESSED_TRIPS,
}


@dataclass(frozen=True)
class Inputs:
    """Reader for a folder that holds one Parquet file or folder per input table."""

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        return f"{str(self.folder).rstrip('/')}/{table}.parquet"

    def read(self, table: str) -> DataFrame:
        return self.spark.read.schema(schemas.to_ddl(_INPUT_SCHEMAS[table])).parquet(
            self.path(table)
        )

    def stream(self, table: str) -> DataFrame:
        return read_feed(self.spark, self.path(table), _INPUT_SCHEMAS[table])

    def raw(self, period: Period | None = None) -> DataFrame:
        """Read the raw trips, optionally filtered by pickup period."""
        trips = self.read("raw_trips")
        return filter_by_pickup_period(trips, period) if period else trips

    def history(self) -> DataFrame:
        """Read the raw trips from both the current and legacy schemas."""
        return read_trip_history(
            self.spark, self.path("raw_trips"), self.path("legacy_trips")
        )

    def lookup(self) -> DataFrame:
        """Read the raw zone lookup."""
        return read_zones(self.spark, self.path("taxi_zones"))

    def zones(self) -> DataFrame:
        """Return the repaired zone lookup."""
        return repair_zones(self.lookup())

    def staged(self, measures: Collection[str] = MEASURES) -> DataFrame:
        return stage_trips(self.raw(), self.zones(), measures=measures)

    def pickups(
        self, period: Period | None = None, measures: Collection[str] = MEASURES
    ) -> DataFrame:
        """Return staged trips without dropoff labels, optionally filtered by pickup period."""
        return stage_pickups(self.raw(period), self.zones(), measures)


def create_store(spark: SparkSession, purpose: str) -> TableStore:
    """Create an empty table store in the cluster's shared folder."""
    return TableStore(spark, work_folder(spark, purpose))
