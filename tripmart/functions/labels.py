"""Code lookup tables and SQL expressions for normalizing labels and flags."""

from __future__ import annotations

import re
from typing import NamedTuple

from tripmart.functions.sql import literal

UNKNOWN = "Unknown"
UNMAPPED = "nan"
OUTSIDE = "Outside of City"

# Code-to-label mappings for the three coded fields of a trip record.
VENDORS = {1: "Creative Mobile Technologies, LLC", 2: "Curb Mobility, LLC", 7: "Helix"}
RATE_CODES = {
    1: "Standard rate",
    2: "JFK",
    3: "Newark",
    4: "Nassau or Westchester",
    5: "Negotiated fare",
    6: "Group ride",
    99: "Null/unknown",
}
PAYMENT_TYPES = {
    0: "Flex Fare trip",
    1: "Credit card",
    2: "Cash",
    3: "No charge",
    4: "Dispute",
    5: "Unknown",
    6: "Voided trip",
}
CODE_TABLES = {
    "vendorid": VENDORS,
    "ratecodeid": RATE_CODES,
    "payment_type": PAYMENT_TYPES,
}
CARD, CASH = 1, 2

# Warehouse vendor codes, which differ from those in the source trip records.
WAREHOUSE_VENDOR_CODES = {
    "Curb Mobility, LLC": 1,
    "Creative Mobile Technologies, LLC": 2,
    "Helix": 3,
}

# Flag values that are parsed as true.
TRUTHY_STRINGS = ("Y", "YES", "TRUE", "1")


class PassengerGroup(NamedTuple):
    key: int
    code: str
    description: str
    fewest: int
    most: int | None


# Passenger count buckets. The last is the default for counts that match no other.
PASSENGER_GROUPS = (
    PassengerGroup(1, "P1", "Solo", 1, 1),
    PassengerGroup(2, "P2", "Couple", 2, 2),
    PassengerGroup(3, "P3_4", "Small group (3-4)", 3, 4),
    PassengerGroup(4, "P5plus", "Large group (5+)", 5, None),
    PassengerGroup(5, "UNK", "Unknown", 0, None),
)


def without_returns(text: str) -> str:
    return rf"replace({text}, '\r', '')"


def clean_label(text: str) -> str:
    """Remove carriage returns, default null or empty labels to ``UNKNOWN``, then trim.

    A label containing only spaces becomes an empty string.
    """
    label = without_returns(text)
    return f"IF({label} <> '', trim({label}), '{UNKNOWN}')"


def is_any_of(text: str, *candidates: str) -> str:
    """Check whether a string equals any of ``candidates``, ignoring case.

    Uses a regex because the first ``lower`` or ``upper`` call in a JVM spends seconds
    initializing case-mapping tables.
    """
    pattern = rf"(?iu)\A(?:{'|'.join(map(re.escape, candidates))})\z"
    return f"({text} RLIKE {literal(pattern)})"


def is_truthy(text: str) -> str:
    matches_truthy = is_any_of(f"trim({without_returns(text)})", *TRUTHY_STRINGS)
    return f"IF({text} <> 'N', {matches_truthy}, false)"


def is_airport_zone(zone_name: str, service_zone: str) -> str:
    return f"({is_any_of(service_zone, 'Airports')} OR {zone_name} RLIKE '(?i)airport')"


def location_id(borough: str, zone_name: str, service_zone: str) -> str:
    """Hash a location's labels into a deterministic ID that is stable across loads."""
    return f"crc32(concat_ws('|', {borough}, {zone_name}, {service_zone}))"


def passenger_group(count: str) -> str:
    """Map a passenger count to its passenger group code."""
    *groups, default_group = PASSENGER_GROUPS
    branches = (
        f"WHEN {count} >= {group.fewest} THEN '{group.code}'"
        for group in reversed(groups)
    )
    return f"CASE {' '.join(branches)} ELSE '{default_group.code}' END"
