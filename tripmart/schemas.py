"""Input table schemas, as mappings of column name to Spark type, and common column groups."""

from __future__ import annotations

from collections.abc import Mapping

ColumnTypes = Mapping[str, str]

AMOUNT_COLUMNS = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
    "congestion_surcharge",
    "airport_fee",
    "cbd_congestion_fee",
)
SURCHARGE_COLUMNS = tuple(
    name
    for name in AMOUNT_COLUMNS
    if name not in ("fare_amount", "tip_amount", "total_amount")
)
NUMERIC_COLUMNS = ("trip_distance", *AMOUNT_COLUMNS)

LOCATION_ID_COLUMNS = ("pulocationid", "dolocationid")
ZONE_LABELS = ("borough", "zone_name", "service_zone")
PICKUP_LABELS = ("pu_borough", "pu_zone", "pu_service_zone")
DROPOFF_LABELS = ("do_borough", "do_zone", "do_service_zone")

TRIP_FIELDS: ColumnTypes = {
    "vendorid": "int",
    "tpep_pickup_datetime": "timestamp_ntz",
    "tpep_dropoff_datetime": "timestamp_ntz",
    "passenger_count": "bigint",
    "trip_distance": "double",
    "ratecodeid": "bigint",
    "store_and_fwd_flag": "string",
    "pulocationid": "bigint",
    "dolocationid": "bigint",
    "payment_type": "bigint",
    **dict.fromkeys(AMOUNT_COLUMNS, "double"),
}
RAW_TRIPS: ColumnTypes = {
    "trip_id": "bigint",
    **TRIP_FIELDS,
    "file_month": "string",
    "received_at": "timestamp_ntz",
}
TRIP_CORRECTIONS: ColumnTypes = {
    "correction_id": "bigint",
    "trip_id": "bigint",
    "issued_at": "timestamp_ntz",
    "change_kind": "string",
    **TRIP_FIELDS,
}
TAXI_ZONES: ColumnTypes = {
    "locationid": "bigint",
    **dict.fromkeys(ZONE_LABELS, "string"),
}
ZONE_CHANGES: ColumnTypes = {"change_id": "bigint", "valid_from": "date", **TAXI_ZONES}

# The 24 fields of a processed delivery, in file order.
PROCESSED_FIELDS = (
    *(name for name in TRIP_FIELDS if name not in LOCATION_ID_COLUMNS),
    *PICKUP_LABELS,
    *DROPOFF_LABELS,
)
PROCESSED_TEXT: ColumnTypes = dict.fromkeys(PROCESSED_FIELDS, "string")
PROCESSED_TRIPS: ColumnTypes = {"record_id": "bigint", **PROCESSED_TEXT}
PROCESSED_LINES: ColumnTypes = {
    "line_id": "bigint",
    "file_name": "string",
    "line_no": "bigint",
    "line_text": "string",
}


def to_ddl(schema: ColumnTypes) -> str:
    """Convert a mapping of column types to a Spark DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in schema.items())
