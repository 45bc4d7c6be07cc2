"""Star schema definition: tables, fact-to-dimension relationships and constraints."""

from __future__ import annotations

from typing import NamedTuple

from tripmart.schemas import DROPOFF_LABELS, NUMERIC_COLUMNS, PICKUP_LABELS, ZONE_LABELS
from tripmart.sources.store import Partitioning, Table

FLAGS = (
    "store_and_forward",
    "is_airport_trip",
    "is_cbd_trip",
    "is_congestion_surcharge",
)
MEASURES = (
    "trip_duration_minutes",
    "average_speed_mph",
    "total_surcharges",
    "net_amount_excl_tips",
)

BY_PICKUP_DAY = Partitioning("pickup_day", "pickup_date_key")
BY_CELL_DAY = Partitioning("pickup_day", "date_key")
BY_CELL_MONTH = Partitioning("pickup_month", "date_key div 100")
# Ids are assigned in arrival order, so updates to recent trips touch few partitions and files.
BY_TRIP_BLOCK = Partitioning(
    "trip_block", "shiftright(trip_id, 30) & 1023", stretch="shiftright(trip_id, 20)"
)

STG_TRIP = Table("stg_trip", ("trip_id",))
DIM_DATE = Table("dim_date", ("date_key",))
DIM_TIME_OF_DAY = Table("dim_time_of_day", ("time_key",))
DIM_VENDOR = Table("dim_vendor", ("vendor_key",))
DIM_LOCATION = Table("dim_location", ("location_key",))
DIM_RATE_CODE = Table("dim_rate_code", ("rate_code_key",))
DIM_PAYMENT_TYPE = Table("dim_payment_type", ("payment_type_key",))
DIM_PASSENGER_GROUP = Table("dim_passenger_group", ("passenger_group_key",))
DIM_TRIP_CHARACTERISTICS = Table(
    "dim_trip_characteristics", ("trip_characteristics_key",)
)
FACT_TRIP = Table(
    "fact_trip", ("trip_id",), BY_PICKUP_DAY, sorted_by=("pickup_location_key",)
)
FACT_DAILY = Table(
    "fact_daily_zone_vendor",
    ("date_key", "vendor_key", "pickup_location_key"),
    BY_CELL_MONTH,
    sorted_by=("date_key",),
)


def trip_keyed_table(name: str, *extra_key_columns: str) -> Table:
    """Define a table partitioned and sorted for lookups and updates by ``trip_id``."""
    return Table(
        name, ("trip_id", *extra_key_columns), BY_TRIP_BLOCK, sorted_by=("trip_id",)
    )


# Auxiliary table holding, for each corrected trip, the message currently applied to the facts.
APPLIED_CORRECTIONS = trip_keyed_table("applied_corrections")

# The columns that identify a member of each dimension.
NATURAL_KEYS = {
    DIM_DATE: ("date_key",),
    DIM_TIME_OF_DAY: ("time_key",),
    DIM_VENDOR: ("vendor_name",),
    DIM_LOCATION: ZONE_LABELS,
    DIM_RATE_CODE: ("rate_code_desc",),
    DIM_PAYMENT_TYPE: ("payment_type_desc",),
    DIM_PASSENGER_GROUP: ("passenger_group_code",),
    DIM_TRIP_CHARACTERISTICS: FLAGS,
}
DIMENSIONS = tuple(NATURAL_KEYS)
TABLES = (STG_TRIP, *DIMENSIONS, FACT_TRIP, FACT_DAILY)


class Role(NamedTuple):
    """A role that a dimension plays in a fact, with the staging columns holding its natural key."""

    name: str
    dimension: Table
    columns: tuple[str, ...]

    @property
    def key(self) -> str:
        """The name of this role's foreign key column in the trip fact."""
        return f"{self.name}_key"

    @property
    def needs_lookup(self) -> bool:
        """Whether the key needs a dimension lookup; date and time keys are derived from the trip."""
        return self.columns != (self.key,)


PICKUP_DATE = Role("pickup_date", DIM_DATE, ("pickup_date_key",))
DROPOFF_DATE = Role("dropoff_date", DIM_DATE, ("dropoff_date_key",))
PICKUP_TIME = Role("pickup_time", DIM_TIME_OF_DAY, ("pickup_time_key",))
DROPOFF_TIME = Role("dropoff_time", DIM_TIME_OF_DAY, ("dropoff_time_key",))
VENDOR = Role("vendor", DIM_VENDOR, ("vendor_name",))
PICKUP_LOCATION = Role("pickup_location", DIM_LOCATION, PICKUP_LABELS)
DROPOFF_LOCATION = Role("dropoff_location", DIM_LOCATION, DROPOFF_LABELS)
RATE_CODE = Role("rate_code", DIM_RATE_CODE, ("rate_code_desc",))
PAYMENT_TYPE = Role("payment_type", DIM_PAYMENT_TYPE, ("payment_type_desc",))
TRIP_CHARACTERISTICS = Role("trip_characteristics", DIM_TRIP_CHARACTERISTICS, FLAGS)
PASSENGER_GROUP = Role(
    "passenger_group", DIM_PASSENGER_GROUP, ("passenger_group_code",)
)

TRIP_ROLES = (
    PICKUP_DATE,
    DROPOFF_DATE,
    PICKUP_TIME,
    DROPOFF_TIME,
    VENDOR,
    PICKUP_LOCATION,
    DROPOFF_LOCATION,
    RATE_CODE,
    PAYMENT_TYPE,
    TRIP_CHARACTERISTICS,
    PASSENGER_GROUP,
)
DAILY_ROLES = (PICKUP_DATE, VENDOR, PICKUP_LOCATION)
DAILY_DIMENSIONS = tuple(role.dimension for role in DAILY_ROLES)

# For each fact table, the foreign key column of each dimension role.
FOREIGN_KEYS = {
    FACT_TRIP: {role: role.key for role in TRIP_ROLES},
    FACT_DAILY: dict(zip(DAILY_ROLES, FACT_DAILY.key)),
}

# Unique constraints in addition to the primary keys.
UNIQUE_KEYS = {
    DIM_VENDOR: {"vendor_code": ("vendor_code",), "vendor_name": ("vendor_name",)},
    DIM_LOCATION: {"location_id": ("location_id",), "labels": ZONE_LABELS},
    DIM_RATE_CODE: {"description": ("rate_code_desc",)},
    DIM_PAYMENT_TYPE: {"description": ("payment_type_desc",)},
    DIM_PASSENGER_GROUP: {"code": ("passenger_group_code",)},
    DIM_TRIP_CHARACTERISTICS: {"flags": FLAGS},
}

REQUIRED_MEASURES = (
    *NUMERIC_COLUMNS,
    *(name for name in MEASURES if name != "average_speed_mph"),
)

# Non-nullable staging columns, with the maximum length of each string column.
REQUIRED_COLUMNS = {
    "vendor_name": 100,
    "rate_code_desc": 50,
    "payment_type_desc": 50,
    "pu_borough": 60,
    "pu_zone": 120,
    "pu_service_zone": 60,
    "do_borough": 60,
    "do_zone": 120,
    "do_service_zone": 60,
    **dict.fromkeys(REQUIRED_MEASURES),
}
