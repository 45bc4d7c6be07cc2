"""Small synthetic input tables with dirty data and edge-case values for each column type.

Zones, timestamps and amounts have low cardinality, so ties and key collisions are common. About
a third of the trips are duplicates of the same ride.
"""

from __future__ import annotations

import csv
import io
import random
from datetime import date, datetime, timedelta
from pathlib import Path

from tests.support import Record, make_trip, write_parquet
from tripmart import schemas

NAN, INF = float("nan"), float("inf")

LEGACY_TRIPS_SCHEMA = {
    "trip_id": "bigint",
    **{
        name: dtype
        for name, dtype in schemas.TRIP_FIELDS.items()
        if name != "cbd_congestion_fee"
    },
    "file_month": "string",
    "vendorid": "bigint",
    "passenger_count": "double",
    "ratecodeid": "double",
}
TABLE_SCHEMAS = {
    "raw_trips": schemas.RAW_TRIPS,
    "legacy_trips": LEGACY_TRIPS_SCHEMA,
    "trip_corrections": schemas.TRIP_CORRECTIONS,
    "taxi_zones": schemas.TAXI_ZONES,
    "zone_changes": schemas.ZONE_CHANGES,
    "processed_trips": schemas.PROCESSED_TRIPS,
    "processed_lines": schemas.PROCESSED_LINES,
}

ZONES = [
    ("Quellhaven", "Halvermere Airport", "Airports"),
    ("Corvane", "Côte d'Évrenne", "Core Zone\r"),
    ("Corvane", " Côte d'Évrenne ", "Core Zone"),
    ("CORVANE", 'The "Spindle", north', "airports"),
    ("Brinmoor", "Old airport Road", "   "),
    ("Brinmoor", "Two\nlines \\", ""),
    ("Unknown", "Outside of City", None),
    (None, "Outside of City", "n/a"),
    ("Tarnwick", "Old airport Road", "\t𝒁"),
]
# Timestamps near snapshots, midnights, month ends, weekend nights and a daylight-saving gap.
TIMESTAMPS = [
    "2025-06-01 00:00",
    "2025-06-12 08:50",
    "2025-06-30 23:50",
    "2025-07-03 08:50",
    "2025-07-10 08:50",
    "2025-07-10 17:50",
    "2025-07-12 19:55",
    "2025-07-15 23:50",
    "2025-07-20 23:50",
    "2025-07-31 23:50",
    "2025-08-20 08:50",
    "2025-08-31 23:50",
    "2025-03-09 01:55",
    "2024-07-04 12:00",
    "1969-12-31 23:50",
]
EDGE_CASE_NUMBERS = [None, NAN, INF, -INF, -0.0, 1e-30, 1e13, -1.7e308]
EDGE_CASE_NUMBERS += [0.004, 1.005, -2.675, 0.1 + 0.2, 99999999.995]
EDGE_CASE_STRINGS = {
    "number": [" 3 ", "\t3", *"n/a NaN $1 1.25e1 .5 5. -2.6755 1d 1e13 ٣".split()],
    "time": [
        f"{d}10:00:00"
        for d in ("2025-06-31 ", "2025-07-01T", "2025-7-1 ", "0000-00-00 ")
    ],
    "label": [
        "  ",
        " Padded ",
        " x",
        "cash",
        "é" * 121,
        'say "hi", then',
        " yes ",
        "T",
        "1",
    ],
}


def write_edge_case_tables(
    output_dir: Path, seed: int = 0, num_trips: int = 900
) -> Path:
    rng = random.Random(seed)
    raw_trips = [
        _generate_raw_trip(rng, trip_id)
        for trip_id in rng.sample(range(-50, 10 * num_trips), num_trips)
    ]
    processed_trips = [
        {"record_id": n, **_generate_processed_trip(rng)} for n in range(num_trips // 3)
    ]
    tables = {
        "raw_trips": raw_trips,
        "legacy_trips": [_generate_legacy_trip(rng, n) for n in range(num_trips // 6)],
        "trip_corrections": _generate_corrections(rng, raw_trips),
        "taxi_zones": [_make_zone(n, labels) for n, labels in enumerate(ZONES, 1)],
        "zone_changes": [_generate_zone_change(rng, n) for n in range(40)],
        "processed_trips": processed_trips,
        "processed_lines": _generate_lines(rng, num_trips // 3),
    }
    for name, schema in TABLE_SCHEMAS.items():
        write_parquet(output_dir / f"{name}.parquet", tables[name], schema)
    return output_dir


def write_empty_tables(output_dir: Path) -> Path:
    for name, schema in TABLE_SCHEMAS.items():
        write_parquet(output_dir / f"{name}.parquet", [], schema)
    return output_dir


def _make_zone(locationid: int, labels: tuple) -> Record:
    return {"locationid": locationid, **dict(zip(schemas.ZONE_LABELS, labels))}


def _generate_zone_change(rng: random.Random, change_id: int) -> Record:
    valid_from = rng.choice([date(2025, 6, 12), date(2025, 7, 1), date(2025, 7, 10)])
    zone = _make_zone(
        rng.choice([1, 2, 3, 4, 5, 99]), rng.choice([*ZONES[::3], (None, None, None)])
    )
    return {"change_id": change_id, "valid_from": valid_from, **zone}


def _generate_raw_trip(rng: random.Random, trip_id: int) -> Record:
    if rng.random() < 1 / 3:
        record = make_trip(
            trip_id, "2025-07-10 08:55:00", total_amount=rng.choice([10.0, 10.0, -10.0])
        )
    else:
        offset = rng.choice([0, 0.5, 59, 60, 61, 120, 599.9, 600, 660, 1200, 1801])
        record = make_trip(
            trip_id,
            datetime.fromisoformat(rng.choice(TIMESTAMPS)) + timedelta(seconds=offset),
            rng.choice([-5, 0, 0.4, 0.7, 30, 60, 540, 600, 600, 1200, 3600, 200_000]),
            vendorid=rng.choice([1, 2, 2, 2, 7, 6]),
            passenger_count=rng.choice([-1, 0, 1, 1, 2, 3, 4, 5, 2**62]),
            trip_distance=rng.choice([0.0, 1.5, 1.5, 1.5, 2.0005, 17.3, -1.0]),
            ratecodeid=rng.choice([1, 1, 1, 2, 99, 0]),
            store_and_fwd_flag=rng.choice(["N", "Y", " yes\r", "", "t"]),
            pulocationid=rng.choice([1, 1, 2, 2, *range(1, 10), 99]),
            dolocationid=rng.choice([1, 2, 2, *range(1, 10), -(2**63)]),
            payment_type=rng.choice([1, 1, 2, 5, 9]),
            file_month=rng.choice(["2025-06", "2025-07", "it's ${late}"]),
        )
        for amount_column in schemas.AMOUNT_COLUMNS:
            record[amount_column] = rng.choice(
                [record[amount_column]] * 6 + [2.5, -2.5, 61.27]
            )
        for column in schemas.NUMERIC_COLUMNS:
            if rng.random() < 0.06:
                record[column] = rng.choice(EDGE_CASE_NUMBERS)
        for column in schemas.TRIP_FIELDS:
            if rng.random() < 0.03:
                record[column] = None
    record["received_at"] += timedelta(
        seconds=rng.choice([-600, 0, 21_000, 21_000.5, 900_000])
    )
    return record


def _generate_legacy_trip(rng: random.Random, trip_id: int) -> Record:
    return {
        **_generate_raw_trip(rng, trip_id),
        "vendorid": rng.choice([1, 2, None, 2**31]),
        "passenger_count": rng.choice([1.0, 1.0, 2.7, -0.5, NAN, INF, 1e19, None]),
        "ratecodeid": rng.choice([1.0, 99.9, NAN, 2.0**63, None]),
    }


def _generate_corrections(rng: random.Random, raw_trips: list[Record]) -> list[Record]:
    corrections = []
    for correction_id in range(len(raw_trips) // 4):
        target_trip = rng.choice(
            [raw_trips[0], rng.choice(raw_trips), rng.choice(raw_trips[:40])]
        )
        delay = timedelta(
            days=rng.choice([-1, 0, 7]), microseconds=rng.choice([-1, 0, 0, 1])
        )
        change_kind = rng.choice(["upsert", "upsert", "upsert", "delete", "UPSERT"])
        corrections.append(
            {
                **({} if change_kind == "delete" else _generate_raw_trip(rng, 0)),
                "correction_id": correction_id,
                "trip_id": target_trip["trip_id"] + rng.choice([0, 0, 0, 0, 2**40]),
                "issued_at": target_trip["received_at"] + delay,
                "change_kind": change_kind,
            }
        )
    corrections += rng.choices(corrections, k=20)
    return rng.sample(corrections, len(corrections))


def _generate_processed_trip(rng: random.Random) -> Record:
    source = _generate_raw_trip(rng, 0)
    source |= dict(zip(schemas.PICKUP_LABELS, rng.choice(ZONES[:5])))
    source |= dict(zip(schemas.DROPOFF_LABELS, rng.choice(ZONES[:5])))
    source |= {
        "vendorid": "Dunmarrow, LLC",
        "ratecodeid": "Metered",
        "payment_type": "Cash",
    }
    record = {}
    for field in schemas.PROCESSED_FIELDS:
        value = source[field]
        field_type = (
            "label"
            if isinstance(value, str)
            else "time" if "datetime" in field else "number"
        )
        text = (
            value.isoformat(" ", "seconds")
            if isinstance(value, datetime)
            else str(value)
        )
        dirty_value = rng.choice(
            [None, "", "\r", f"{text}\r", *EDGE_CASE_STRINGS[field_type]]
        )
        record[field] = dirty_value if rng.random() < 0.1 else text
    return record


def _generate_lines(rng: random.Random, num_lines: int) -> list[Record]:
    lines = []
    for line_id in range(num_lines):
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        csv.writer(buffer, quoting=quoting).writerow(
            _generate_processed_trip(rng).values()
        )
        text = buffer.getvalue().removesuffix("\n")
        header = "﻿" + ",".join(schemas.PROCESSED_FIELDS).upper()
        malformed_lines = ["", " ", '""', header, text[:70], f"{text},a,b"]
        malformed_lines += [prefix + text for prefix in ('"', 'x"', "#")]
        lines.append(
            {
                "line_id": line_id,
                "file_name": f"file-{line_id % 3}.csv",
                "line_no": line_id // 3 + 1,
                "line_text": (
                    rng.choice(malformed_lines) if rng.random() < 0.2 else text
                ),
            }
        )
    return lines
