"""Test row-level transformations against Python's exact arithmetic and datetime handling."""

from __future__ import annotations

import math
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import df_from_records, df_from_tuples, make_trip, collect_tuples
from tripmart.functions import clock, labels, numbers
from tripmart.functions.numbers import MILES, MINUTES, MONEY, DecimalSpec
from tripmart.functions.sql import aggregate, with_sql_columns, literal
from tripmart.period import Period
from tripmart.schemas import (
    NUMERIC_COLUMNS,
    PROCESSED_TRIPS,
    SURCHARGE_COLUMNS,
    TAXI_ZONES,
)
from tripmart.warehouse.staging import (
    stage_processed_trips,
    stage_trips,
    staged_number_sql,
)

hypothesis_settings = settings(
    max_examples=8, deadline=None, database=None, derandomize=True
)


def evaluate(spark, data_type, values, expression):
    return [
        v
        for (v,) in collect_tuples(
            df_from_tuples(spark, f"x {data_type}", zip(values)).selectExpr(expression)
        )
    ]


def exact(value: float | None) -> Fraction:
    return (
        Fraction(repr(value))
        if value is not None and math.isfinite(value)
        else Fraction(0)
    )


def round_half_away_from_zero(value: Fraction, spec: DecimalSpec) -> Decimal | None:
    unscaled = math.floor(abs(value) * 10**spec.scale + Fraction(1, 2))
    if unscaled >= 10**spec.precision:
        return None
    return Decimal(unscaled if value >= 0 else -unscaled).scaleb(-spec.scale)


def test_amounts_round_from_shortest_decimal_representation(spark):
    rng = random.Random(1)
    cents = [rng.randrange(-(10**n), 10**n) for n in range(1, 11) for _ in range(200)]
    ties = [(amount * 10 + 5) / 1000 for amount in cents]
    near_ties = [
        math.nextafter(tie, direction)
        for tie in ties
        for direction in (-math.inf, math.inf)
    ]
    edge_cases = [
        None,
        math.nan,
        math.inf,
        -0.0,
        5e-324,
        99999999.994,
        99999999.995,
        -1e8,
        1.7e308,
    ]
    values = ties + near_ties + edge_cases

    staged = evaluate(spark, "double", values, staged_number_sql("x"))

    assert staged == [
        round_half_away_from_zero(exact(value), MONEY) for value in values
    ]


@hypothesis_settings
@given(st.lists(st.floats() | st.floats(-1e9, 1e9), min_size=200, max_size=200))
def test_staged_doubles_match_exact_arithmetic(spark, values):
    staged = evaluate(spark, "double", values, staged_number_sql("x"))
    assert staged == [
        round_half_away_from_zero(exact(value), MONEY) for value in values
    ]


def test_measures_use_unrounded_inputs_and_round_once(spark):
    rng = random.Random(2)

    def generate_number():
        return rng.choice(
            [None, math.nan, 0.0, 1e12, *[rng.randrange(-9000, 9000) / 2000] * 30]
        )

    durations = [
        rng.choice([1, 8, 720, 1679, 7200, 6_000_000_000]) for _ in range(3000)
    ]
    records = [
        make_trip(n, seconds=s, **{c: generate_number() for c in NUMERIC_COLUMNS})
        for n, s in enumerate(durations)
    ]
    records.append(make_trip(len(records), total_amount=1e300, tip_amount=1e300))
    staged_df = stage_trips(
        df_from_records(spark, records), df_from_records(spark, [], TAXI_ZONES)
    )

    for row in staged_df.collect():
        record = records[row.trip_id]
        values = {column: exact(record[column]) for column in NUMERIC_COLUMNS}
        duration = (row.dropoff_dt - row.pickup_dt) // timedelta(seconds=1)
        assert row.trip_duration_minutes == round_half_away_from_zero(
            Fraction(duration, 60), MINUTES
        )
        assert row.average_speed_mph == round_half_away_from_zero(
            values["trip_distance"] * 3600 / duration, MILES
        )
        assert row.total_surcharges == round_half_away_from_zero(
            sum(map(values.get, SURCHARGE_COLUMNS)), MONEY
        )
        net_amount = values["total_amount"] - values["tip_amount"]
        assert row.net_amount_excl_tips == round_half_away_from_zero(net_amount, MONEY)


def stage_text_records(spark, records: list[dict[str, str]]) -> list:
    """Stage seven-second trips with the given string fields and return rows in input order."""
    timestamps = {"tpep_pickup_datetime": "2025-07-10 12:00:00"}
    timestamps["tpep_dropoff_datetime"] = "2025-07-10 12:00:07"
    rows = [
        {"record_id": n, **timestamps, **fields} for n, fields in enumerate(records)
    ]
    staged_df = stage_processed_trips(
        df_from_records(spark, rows, PROCESSED_TRIPS), keep=["record_id"]
    )
    return sorted(staged_df.collect())


def test_sums_stay_exact_when_large_terms_cancel_or_small_terms_break_ties(spark):
    cases = [
        ({"extra": 1e15, "mta_tax": 0.3, "tolls_amount": -1e15}, "0.30", "0.00"),
        (
            {
                "extra": 2e23,
                "mta_tax": -1e23,
                "tolls_amount": -1e23,
                "airport_fee": 1.0,
            },
            "1",
            "0",
        ),
        (
            {"extra": 1.7e308, "mta_tax": -0.005, "tolls_amount": -1.7e308},
            "-0.01",
            "0.00",
        ),
        ({"total_amount": 100000000000000.1, "tip_amount": 1e14}, "0.00", "0.10"),
        ({"total_amount": 0.005, "tip_amount": 1e-20}, "0.00", "0.00"),
        ({"total_amount": -0.005, "tip_amount": 5e-324}, "0.00", "-0.01"),
    ]
    records = [
        make_trip(n, **{"total_amount": 0.0} | fields)
        for n, (fields, *_) in enumerate(cases)
    ]
    empty_zones_df = df_from_records(spark, [], TAXI_ZONES)
    from_doubles = sorted(
        stage_trips(df_from_records(spark, records), empty_zones_df).collect()
    )
    from_strings = stage_text_records(
        spark, [{k: repr(v) for k, v in f.items()} for f, *_ in cases]
    )

    for staged in (from_doubles, from_strings):
        actual = [(row.total_surcharges, row.net_amount_excl_tips) for row in staged]
        assert actual == [
            (Decimal(surcharges), Decimal(net)) for _, surcharges, net in cases
        ]


def test_numeric_strings_of_any_length_are_staged_exactly(spark):
    rng = random.Random(4)

    def generate_numeric_string() -> str:
        prefix = f"{rng.randrange(300)}.{rng.randrange(100):02d}"
        variants = [
            f"{prefix}5",
            f"{prefix}4{'9' * 60}",
            f"{prefix}5{'0' * 50}1",
            f"0.00000097{'2' * 40}3",
        ]
        variants += ["1e40", "10E+39", "1e-70", ".1e-69", "0", "5.", "99999999.995"]
        return rng.choice(["", "-", " +"]) + rng.choice(variants)

    records = [
        {
            name: generate_numeric_string()
            for name in (*NUMERIC_COLUMNS, "passenger_count")
        }
        for _ in range(1500)
    ]

    for record, row in zip(records, stage_text_records(spark, records), strict=True):
        values = {name: Fraction(Decimal(text)) for name, text in record.items()}
        count = int(values["passenger_count"])
        assert row.passenger_count == (count if abs(count) < 2**63 else None)
        assert row.total_amount == round_half_away_from_zero(
            values["total_amount"], MONEY
        )
        assert row.average_speed_mph == round_half_away_from_zero(
            values["trip_distance"] * 3600 / 7, MILES
        )
        assert row.total_surcharges == round_half_away_from_zero(
            sum(map(values.get, SURCHARGE_COLUMNS)), MONEY
        )
        net_amount = values["total_amount"] - values["tip_amount"]
        assert row.net_amount_excl_tips == round_half_away_from_zero(net_amount, MONEY)
        assert row.is_cbd_trip == (values["cbd_congestion_fee"] > 0)


def test_extreme_exponents_yield_null_or_zero_and_still_set_flags(spark):
    fields = (*NUMERIC_COLUMNS, "passenger_count")
    texts = [
        "1e2147483647",
        f"1e{'9' * 400}",
        "1e-400",
        "1e-2147483648",
        "0e2147483647",
    ]
    records = [dict.fromkeys(fields, text) for text in texts]
    overflow, extreme_overflow, underflow, extreme_underflow, zero = stage_text_records(
        spark, records
    )

    measures = (*fields, "average_speed_mph", "total_surcharges")
    assert {row[name] for row in (overflow, extreme_overflow) for name in measures} == {
        None
    }
    assert {
        row[name] for row in (underflow, extreme_underflow, zero) for name in measures
    } == {0}
    assert overflow.net_amount_excl_tips == 0
    flags = ("is_airport_trip", "is_cbd_trip", "is_congestion_surcharge")
    assert all(
        row[flag] for row in (overflow, underflow, extreme_underflow) for flag in flags
    )
    assert not any(zero[flag] for flag in flags)


def test_exponents_of_any_length_preserve_order_and_relative_magnitude(spark):
    def make_fields(total: str, tip: str) -> dict[str, str]:
        return {
            "total_amount": total,
            "tip_amount": tip,
            "extra": total,
            "mta_tax": f"-{tip}",
        }

    cases = [
        (make_fields(f"2e{10**18}", f"2e{2 * 10**18}"), None),
        (make_fields(f"1e+{'0' * 40}2", "1"), 99),
    ]
    for exponent in (10**15, 3 * 10**15, 10**16, 10**18, 19 * 10**30, 10**400):
        cases += [
            (make_fields(f"2e{exponent}", f"2.0E+0{exponent} "), 0),
            (make_fields(f"200e{exponent - 2}", f"0.2e{exponent + 1}"), 0),
            (make_fields(f"2e{exponent}", f"2e{exponent - 1}"), None),
            (make_fields(f"20e{exponent - 1}", f"2e{exponent + 10**15}"), None),
            (make_fields("0.005", f"1e-{exponent}"), 0),
        ]
    tie_fields = {"extra": "0.005", "mta_tax": f"1e-{10**30}"}
    records = [fields for fields, _ in cases]
    records += [
        tie_fields | {"airport_fee": f"-9e-{10**digits}"} for digits in (29, 31)
    ]

    *rows, below_half, above_half = stage_text_records(spark, records)

    for row, (fields, expected) in zip(rows, cases, strict=True):
        assert row.net_amount_excl_tips == row.total_surcharges == expected, fields
    assert (below_half.total_surcharges, 100 * above_half.total_surcharges) == (0, 1)


def test_ratios_round_half_away_from_zero(spark):
    pairs = [(a, b) for a in range(-30, 31) for b in (-8, -3, 0, 3, 8, 16, 200)]
    pairs.append((10**17 - 1, 2 * 10**18))
    df = df_from_tuples(spark, "a bigint, b bigint", pairs)
    spec = DecimalSpec(6, 1)

    actual = collect_tuples(df.selectExpr(numbers.ratio("a", "b", spec)))

    assert actual == [
        (round_half_away_from_zero(Fraction(a, b), spec) if b else None,)
        for a, b in pairs
    ]


def test_sum_and_mean_ignore_nulls_and_preserve_precision(spark):
    amounts_df = df_from_tuples(
        spark, "x string", [("99999999.99",)] * 1000 + [("0.01",), (None,)]
    )
    totals_df = aggregate(
        with_sql_columns(amounts_df, x=f"CAST(x AS {MONEY})"),
        total=numbers.exact_sum("x"),
        mean=numbers.mean("x", MONEY),
        too_narrow=numbers.exact_sum("x", MONEY),
    )
    total = Decimal("99999999990.01")
    assert collect_tuples(totals_df) == [
        (
            total,
            round_half_away_from_zero(Fraction(total) / 1001, DecimalSpec(14, 6)),
            None,
        )
    ]


def test_parse_integer_truncates_toward_zero(spark):
    cases = {
        "1.0": 1,
        " 2.7 ": 2,
        "-1.9": -1,
        "2.5e1": 25,
        "two": 0,
        "0.99999999999999999": 0,
        "0.99999999999999999999999": 0,
        "9223372036854775807": 2**63 - 1,
        "9223372036854775808": None,
        "1e400": None,
        "1e-999999999": 0,
    }
    expression = numbers.parse_integer(numbers.number_or_zero("x"))
    assert evaluate(spark, "string", cases, expression) == list(cases.values())


@hypothesis_settings
@given(st.lists(st.datetimes(), min_size=100, max_size=100))
def test_wall_clock_conversions_ignore_session_time_zone(spark, timestamps):
    dst_gap_timestamp = datetime(2025, 3, 9, 2, 30, 0, 999_999)
    timestamps = [*timestamps, dst_gap_timestamp, datetime(1969, 12, 31, 23, 59, 59, 1)]
    df = with_sql_columns(
        df_from_tuples(spark, "x timestamp_ntz", zip(timestamps)),
        s=clock.to_epoch_seconds("x"),
    )

    actual_df = df.selectExpr(
        clock.from_seconds("s"),
        clock.date_key(clock.date_from_seconds("s")),
        clock.time_key("s"),
    )

    assert collect_tuples(actual_df) == [
        (
            ts.replace(microsecond=0),
            ts.year * 10000 + ts.month * 100 + ts.day,
            ts.hour * 60 + ts.minute,
        )
        for ts in timestamps
    ]


def test_parse_timestamp_returns_null_for_invalid_values_or_formats(spark):
    invalid_texts = [
        "2025-02-29 10:00:00",
        "2025-07-14 24:00:00",
        "2025-07-14T09:05:00",
        "2025-07-14 09:05",
        "2025-07-14 09:05:00.5",
        " 2025-07-14 09:05:00",
        "2025-07-14 09:05:00\n",
        "0000-01-01 00:00:00",
        None,
    ]
    texts = ["2024-02-29 02:30:00", *invalid_texts]
    parsed = evaluate(spark, "string", texts, clock.parse_timestamp("x"))
    assert parsed == [datetime(2024, 2, 29, 2, 30), *[None] * len(invalid_texts)]


def test_clean_label_applies_default_before_trimming(spark):
    cases = {
        None: "Unknown",
        "": "Unknown",
        "\r": "Unknown",
        "  ": "",
        " a\r ": "a",
        "\ta": "\ta",
    }
    assert evaluate(spark, "string", cases, labels.clean_label("x")) == list(
        cases.values()
    )


def test_is_truthy_parses_flag_variants(spark):
    truthy = ["y", " yes ", "True\r", "1"]
    falsy = [None, "", "N", "T", "1.0", "Y\n", "\tY"]
    flags = evaluate(spark, "string", truthy + falsy, labels.is_truthy("x"))
    assert flags == [True] * len(truthy) + [False] * len(falsy)


def test_name_matching_is_case_insensitive_and_literal(spark):
    texts = ["CÔTE (N.) & \\E", "côte (n.) & \\e", "Côte (Nx) & \\E"]
    matches = evaluate(spark, "string", texts, labels.is_any_of("x", "Côte (N.) & \\E"))
    assert matches == [True, True, False]


@pytest.mark.parametrize(
    "value",
    [
        "it's",
        "back\\slash\\",
        "${env:HOME}",
        "a\r\nb",
        "𝒁",
        2**40,
        0.1,
        date(2025, 7, 1),
        None,
    ],
)
def test_literals_round_trip_through_sql(spark, value):
    assert collect_tuples(spark.sql(f"SELECT {literal(value)}")) == [(value,)]


def test_period_parsing_and_date_ranges():
    assert Period.parse("2024-12") == Period(date(2024, 12, 1), date(2024, 12, 31))
    assert len(Period.month(2024, 2).days) == 29
    assert Period.parse("2024-12-31..2025-02-01").month_keys == {202412, 202501, 202502}
    with pytest.raises(ValueError, match="before it starts"):
        Period.parse("2025-07-02..2025-07-01")
