"""Trip fare prediction.

A metered fare is a base fare plus per-mile and per-minute charges that depend on the rate code.
The model is this tariff table, fitted by least squares from moments that are additive across
tasks. The row with a null rate code is a global fit, used as a fallback for missing or rare codes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripmart.functions.sql import aggregate, with_sql_columns, literal
from tripmart.models.training import HAS_PLAUSIBLE_DURATION
from tripmart.operators.skew import join_lookup
from tripmart.runtime import materialize
from tripmart.sources.store import Table, TableStore
from tripmart.warehouse.staging import valid_trips

TARIFFS = Table("tariffs")

_TERMS = ("base", "per_mile", "per_minute", "spread")
_MIN_TRIPS_PER_RATE = 10
# Added to both feature variances so the fit is solvable even if a rate code's trips are identical.
_RIDGE = 0.01


def filter_billable_trips(raw_df: DataFrame) -> DataFrame:
    """Return valid trips with a plausible duration, distance and fare."""
    return valid_trips(raw_df).filter(
        f"{HAS_PLAUSIBLE_DURATION} AND trip_distance > 0 AND trip_distance <= 100"
        " AND fare_amount > 0 AND fare_amount <= 500"
    )


def fit_tariffs(raw_df: DataFrame) -> DataFrame:
    """Fit the tariffs, then refit without the first fit's outliers to exclude mistyped fares."""
    trips = filter_billable_trips(raw_df)
    scored = with_expected_fare(trips, materialize(_fit_least_squares(trips)))
    return _fit_least_squares(
        scored.filter("abs(fare_amount - predicted_fare) <= 2 * spread + 0.01")
    )


def train(raw_df: DataFrame, path: str) -> DataFrame:
    """Fit the tariff table and save it."""
    return TableStore(raw_df.sparkSession, path).save(TARIFFS, fit_tariffs(raw_df))


def load(spark: SparkSession, path: str) -> DataFrame:
    return TableStore(spark, path).read(TARIFFS)


def with_expected_fare(trips: DataFrame, tariffs: DataFrame) -> DataFrame:
    """Add ``predicted_fare`` and ``spread`` (the tariff's residual std. dev.) to valid trips."""
    fallback = tariffs.filter("ratecodeid IS NULL").first()
    terms = {
        term: f"coalesce({term}, {literal(fallback and fallback[term])})"
        for term in _TERMS
    }
    joined = with_sql_columns(join_lookup(trips, tariffs, ["ratecodeid"]), **terms)
    fare_expr = "base + per_mile * trip_distance + per_minute * seconds / 60"
    return with_sql_columns(joined, predicted_fare=fare_expr)


def score(raw_df: DataFrame, tariffs: DataFrame) -> DataFrame:
    """Return the actual and predicted fare for each billable trip.

    Predictions are null if the model had no training data.
    """
    scored = with_expected_fare(filter_billable_trips(raw_df), tariffs)
    return scored.select("trip_id", "fare_amount", "predicted_fare")


def _fit_least_squares(trips: DataFrame) -> DataFrame:
    samples = trips.selectExpr(
        "ratecodeid", "trip_distance x", "seconds / 60 t", "fare_amount y"
    )
    pairs = ("xx", "xt", "tt", "xy", "ty", "yy")
    sums = aggregate(
        samples.groupBy("ratecodeid"),
        trips="count(*)",
        **{moment: f"sum({' * '.join(moment)})" for moment in (*"xty", *pairs)},
    )
    means = aggregate(
        sums.rollup("ratecodeid"),
        is_general="grouping(ratecodeid) = 1",
        trips="sum(trips)",
        **{moment: f"sum({moment}) / sum(trips)" for moment in (*"xty", *pairs)},
    ).filter(f"is_general OR ratecodeid IS NOT NULL AND trips >= {_MIN_TRIPS_PER_RATE}")
    covariances = with_sql_columns(
        means,
        **{a + b: f"{a}{b} - {a} * {b} + {_RIDGE if a == b else 0}" for a, b in pairs},
    )
    slopes = with_sql_columns(
        covariances,
        per_mile="(xy * tt - ty * xt) / (xx * tt - xt * xt)",
        per_minute="(ty * xx - xy * xt) / (xx * tt - xt * xt)",
    )
    return slopes.selectExpr(
        "ratecodeid",
        "y - per_mile * x - per_minute * t AS base",
        "per_mile",
        "per_minute",
        "sqrt(greatest(yy - per_mile * xy - per_minute * ty, 0)) AS spread",
    )
