"""Stage typed, validated trips as the input to every dimension, fact and report.

Raw records and delivered text are staged to the same schema. Staging is lazy and needs no shuffle,
so column pruning lets a query compute only the columns it uses.

Raw trips are rejected only for a null passenger count or invalid timestamps. Refunds, duplicates,
zero distances and out-of-range years are kept. Missing numbers become 0 and overflows become null.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tripmart.functions import clock, labels, numbers
from tripmart.functions.numbers import MILES, MINUTES, MONEY
from tripmart.functions.sql import with_sql_columns, literal, look_up
from tripmart.operators.numbering import freeze_order, number_rows
from tripmart.operators.pruning import build_range_predicate
from tripmart.operators.skew import join_lookup
from tripmart.period import Period
from tripmart.schemas import (
    DROPOFF_LABELS,
    NUMERIC_COLUMNS,
    PICKUP_LABELS,
    SURCHARGE_COLUMNS,
    ZONE_LABELS,
)
from tripmart.sources.store import Table
from tripmart.warehouse.model import FLAGS, MEASURES
from tripmart.warehouse.prepare import (
    LABELS_BY_LOCATION_COLUMN,
    drop_missing_passengers,
)

QUARANTINE = Table("quarantine")

CODE_LABELS = {
    "vendorid": "vendor_name",
    "ratecodeid": "rate_code_desc",
    "payment_type": "payment_type_desc",
}
CALENDAR_KEYS = (
    "pickup_date_key",
    "dropoff_date_key",
    "pickup_time_key",
    "dropoff_time_key",
)
STAGED_COLUMNS = (
    "pickup_dt",
    "dropoff_dt",
    *CALENDAR_KEYS,
    "vendor_name",
    "passenger_count",
    "passenger_group_code",
    "rate_code_desc",
    "payment_type_desc",
    *FLAGS,
    *NUMERIC_COLUMNS,
    *PICKUP_LABELS,
    *DROPOFF_LABELS,
    *MEASURES,
    "has_airport_fee",
)

HAS_VALID_TIMES = "pickup_second < dropoff_second"
REJECTION_REASON = """CASE
    WHEN passenger_count IS NULL THEN 'no_passenger_count'
    WHEN pickup_second IS NULL OR dropoff_second IS NULL THEN 'missing_time'
    WHEN pickup_second = dropoff_second THEN 'zero_duration'
    WHEN pickup_second > dropoff_second THEN 'negative_duration'
END"""
_DURATION_SECONDS_SQL = "dropoff_second - pickup_second"


class _NumberSource(NamedTuple):
    """SQL for reading a numeric column: ``estimate`` and ``exact`` for ``numbers.rounded``,
    ``text`` for ``numbers.truncated_sum``, and the ``is_positive`` predicate."""

    estimate: Callable[[str], str]
    exact: Callable[[str], str]
    text: str | None
    is_positive: Callable[[str], str]

    def rounded(self, column: str) -> str:
        decimal_type = MILES if column == "trip_distance" else MONEY
        return numbers.rounded(self.estimate(column), self.exact(column), decimal_type)

    def combined(self, signs: Mapping[str, int]) -> str:
        """Return SQL for the signed sum of unrounded amounts, rounded once at the end."""
        scale = MONEY.scale + 1
        return numbers.rounded(
            " + ".join(
                f"{sign} * {self.estimate(column)}" for column, sign in signs.items()
            ),
            f"{numbers.truncated_sum(signs, scale, self.text)} * 1E-{scale}BD",
            MONEY,
            size=" + ".join(f"abs({self.estimate(column)})" for column in signs),
        )

    def speed(self) -> str:
        distance_column = "trip_distance"
        scale = MILES.scale + 1
        truncated_sql = numbers.truncated_sum(
            {distance_column: clock.HOUR}, scale, self.text
        )
        quotient_sql = f"transform(array({truncated_sql}), cut -> (cut - cut % seconds) / seconds)[0]"
        return numbers.rounded(
            f"try_divide({self.estimate(distance_column)} * {clock.HOUR}, seconds)",
            f"IF(seconds > 0, try_cast({quotient_sql} AS BIGINT), NULL) * 1E-{scale}BD",
            MILES,
        )


_FROM_DOUBLES = _NumberSource(
    estimate="nanvl(coalesce({}, 0D), 0D)".format,
    exact=numbers.finite_or_zero,
    text=numbers.to_shortest_string(numbers.finite_or_zero("term")),
    is_positive=lambda column: f"{numbers.finite_or_zero(column)} > 0",
)
_FROM_TEXT = _NumberSource(
    "DOUBLE({})".format, numbers.castable, None, numbers.is_positive_text
)


def filter_by_pickup_period(raw: DataFrame, period: Period) -> DataFrame:
    """Filter raw trips by pickup period, using predicate pushdown before deriving any columns."""
    return raw.filter(period.holds_time("tpep_pickup_datetime"))


def filter_by_pickup_days(raw: DataFrame, epoch_days: Collection[int]) -> DataFrame:
    """Filter raw trips by pickup date (days since the Unix epoch), using predicate pushdown."""
    time_ranges = [(day * clock.DAY, (day + 1) * clock.DAY) for day in epoch_days]
    candidates = raw.filter(
        build_range_predicate("tpep_pickup_datetime", time_ranges, clock.from_seconds)
    )
    return candidates.filter(
        expr("unix_date(DATE(tpep_pickup_datetime))").isin(*epoch_days)
    )


def with_seconds(trips: DataFrame) -> DataFrame:
    """Add ``pickup_second`` and ``dropoff_second`` as whole epoch seconds."""
    return with_sql_columns(
        trips,
        pickup_second=clock.to_epoch_seconds("tpep_pickup_datetime"),
        dropoff_second=clock.to_epoch_seconds("tpep_dropoff_datetime"),
    )


def staged_number_sql(column: str) -> str:
    """Return SQL that converts a raw distance or amount to its staged value."""
    return _FROM_DOUBLES.rounded(column)


def staged_number_from_text_sql(column: str) -> str:
    """Return SQL for a staged passenger count, distance or amount, given a valid numeric string."""
    if column == "passenger_count":
        return numbers.parse_integer(column)
    return _FROM_TEXT.rounded(column)


def valid_trips(raw: DataFrame, *columns_to_round: str) -> DataFrame:
    """Return raw trips that pass staging validation, keeping their source ids and codes.

    Adds ``pickup_second``, ``dropoff_second``, the duration in ``seconds``, ``pickup_date`` and
    ``pickup_hour``. Distances and amounts in ``columns_to_round`` are rounded as in staging.
    """
    return with_sql_columns(
        with_seconds(drop_missing_passengers(raw)).filter(HAS_VALID_TIMES),
        seconds=_DURATION_SECONDS_SQL,
        pickup_date="DATE(tpep_pickup_datetime)",
        pickup_hour=clock.hour_from_seconds("pickup_second"),
        **{column: staged_number_sql(column) for column in columns_to_round},
    )


def rejected_trips(raw: DataFrame) -> DataFrame:
    """Return full raw records that fail staging validation, with the first matching ``reason``."""
    flagged = with_sql_columns(
        with_seconds(raw), reason=REJECTION_REASON, seconds=_DURATION_SECONDS_SQL
    )
    return flagged.filter("reason IS NOT NULL").drop("pickup_second", "dropoff_second")


def assign_surrogate_keys(raw: DataFrame) -> DataFrame:
    """Assign sequential surrogate keys in load order, regardless of input row order.

    Every prepared trip gets a ``stg_trip_id``; those with valid times also get a ``fact_trip_key``.
    """
    load_order = ("file_month", "received_at", "trip_id")
    prepared = with_seconds(drop_missing_passengers(raw)).selectExpr(
        *load_order, f"({HAS_VALID_TIMES}) IS TRUE AS is_valid"
    )
    numbered = number_rows(freeze_order(prepared, *load_order), "stg_trip_id")
    valid = number_rows(numbered.filter("is_valid"), "fact_trip_key")
    return valid.unionByName(
        numbered.filter("NOT is_valid"), allowMissingColumns=True
    ).select("trip_id", "stg_trip_id", "fact_trip_key")


def with_code_labels(trips: DataFrame, unmapped: str = labels.UNMAPPED) -> DataFrame:
    """Add a label for each code column, using the warehouse column names."""
    label_exprs = {
        label_column: look_up(code_column, labels.CODE_TABLES[code_column], unmapped)
        for code_column, label_column in CODE_LABELS.items()
        if code_column in trips.columns
    }
    return with_sql_columns(trips, **label_exprs)


def with_zone_labels(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Join cleaned zone labels and ``starts_at_airport`` to trips by location id.

    String cleaning and matching run before the join, once per zone instead of once per trip.
    """
    defaults = {}
    for join_key, label_columns in LABELS_BY_LOCATION_COLUMN.items():
        if join_key not in trips.columns:
            continue
        label_exprs = [
            f"{labels.clean_label(column)} AS {alias}"
            for column, alias in zip(ZONE_LABELS, label_columns)
        ]
        lookup = zones.selectExpr(f"locationid AS {join_key}", *label_exprs)
        defaults |= {
            name: f"coalesce({name}, {literal(labels.UNKNOWN)})"
            for name in label_columns
        }
        if label_columns == PICKUP_LABELS:
            lookup = with_sql_columns(
                lookup, starts_at_airport=labels.is_airport_zone(*label_columns[1:])
            )
            defaults["starts_at_airport"] = "starts_at_airport IS TRUE"
        trips = join_lookup(trips, lookup, [join_key])
    return with_sql_columns(trips, **defaults)


def with_calendar_keys(trips: DataFrame) -> DataFrame:
    """Add pickup and dropoff timestamps, date keys and time keys. Apply ``with_seconds`` first."""
    return with_sql_columns(trips, **_calendar_columns())


def stage_trips(
    raw: DataFrame,
    zones: DataFrame,
    keep: Sequence[str] = ("trip_id",),
    measures: Collection[str] = MEASURES,
) -> DataFrame:
    """Stage raw trips using the repaired zone lookup, passing through the columns in ``keep``.

    Equivalent to preparing, delivering and staging them as text, but without the CSV round trip.
    Exact ``measures`` are slow to plan, so short queries should request only those they need.
    """
    trips = with_code_labels(with_zone_labels(valid_trips(raw), zones))
    return _derive_staged_columns(trips, keep, _FROM_DOUBLES, measures)


def stage_pickups(
    raw: DataFrame, zones: DataFrame, measures: Collection[str] = MEASURES
) -> DataFrame:
    """Run ``stage_trips`` without the dropoff zone join, which Spark cannot prune by itself."""
    return stage_trips(raw.drop("dolocationid"), zones, measures=measures)


def stage_processed_trips(
    processed: DataFrame, keep: Sequence[str] = ("trip_id",)
) -> DataFrame:
    """Stage delivered trips from their 24 string columns, passing through the columns in ``keep``.

    Only trips with unparseable times or a non-positive duration are dropped. Bad numbers become 0.
    """
    strip_cr = labels.without_returns
    pickup, dropoff = time_columns = ("tpep_pickup_datetime", "tpep_dropoff_datetime")
    parsed = with_sql_columns(
        processed,
        **{column: clock.parse_timestamp(strip_cr(column)) for column in time_columns},
    )
    passenger_count_sql = numbers.parse_integer(
        numbers.number_or_zero(strip_cr("passenger_count"))
    )
    trips = with_sql_columns(
        parsed.filter(f"{pickup} < {dropoff}"),
        pickup_second=f"unix_timestamp({pickup})",
        dropoff_second=f"unix_timestamp({dropoff})",
        seconds=f"unix_timestamp({dropoff}) - unix_timestamp({pickup})",
        starts_at_airport=labels.is_airport_zone(
            *map(labels.clean_label, PICKUP_LABELS[1:])
        ),
        passenger_count=f"IF({strip_cr('passenger_count')} <> '', {passenger_count_sql}, NULL)",
        **{
            column: numbers.number_or_zero(strip_cr(column))
            for column in NUMERIC_COLUMNS
        },
        **{name: labels.clean_label(code) for code, name in CODE_LABELS.items()},
        **{
            label: labels.clean_label(label)
            for label in (*PICKUP_LABELS, *DROPOFF_LABELS)
        },
    )
    return _derive_staged_columns(trips, keep, _FROM_TEXT, MEASURES)


def _derive_staged_columns(
    trips: DataFrame,
    keep: Sequence[str],
    source: _NumberSource,
    measures: Collection[str],
) -> DataFrame:
    """Derive flags and measures from unrounded values, rounding each result only once."""
    derived_exprs = {
        **_calendar_columns(),
        "passenger_group_code": labels.passenger_group("passenger_count"),
        "store_and_forward": labels.is_truthy("store_and_fwd_flag"),
        "has_airport_fee": source.is_positive("airport_fee"),
        "is_airport_trip": f"starts_at_airport OR {source.is_positive('airport_fee')}",
        "is_cbd_trip": source.is_positive("cbd_congestion_fee"),
        "is_congestion_surcharge": source.is_positive("congestion_surcharge"),
        "trip_duration_minutes": numbers.rounded(
            "seconds / 60", "seconds / 60BD", MINUTES
        ),
        "average_speed_mph": source.speed(),
        "total_surcharges": source.combined(dict.fromkeys(SURCHARGE_COLUMNS, 1)),
        "net_amount_excl_tips": source.combined({"total_amount": 1, "tip_amount": -1}),
        **{column: source.rounded(column) for column in NUMERIC_COLUMNS},
    }
    column_exprs = {name: name for name in trips.columns} | derived_exprs
    output_columns = (
        c
        for c in STAGED_COLUMNS
        if c in column_exprs and (c in measures or c not in MEASURES)
    )
    return trips.selectExpr(
        *keep, *(f"{column_exprs[c]} AS {c}" for c in output_columns)
    )


def _calendar_columns() -> dict[str, str]:
    columns = {}
    for prefix in ("pickup", "dropoff"):
        seconds_column = f"{prefix}_second"
        columns[f"{prefix}_dt"] = clock.from_seconds(seconds_column)
        columns[f"{prefix}_date_key"] = clock.date_key(f"DATE(tpep_{prefix}_datetime)")
        columns[f"{prefix}_time_key"] = clock.time_key(seconds_column)
    return columns
