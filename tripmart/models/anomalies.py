"""Anomaly detection for meter faults and fraud, based on deviation from similar trips.

The baselines are the route's typical distance and duration, the tariff's expected fare, and the
vendor's billing patterns. Each deviation from a baseline is a *signal*. Signals are centred and
scaled by their own quantiles, which, unlike the variance, are robust to outliers.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from tripmart.functions.sql import aggregate, with_sql_columns, literal
from tripmart.models import fares
from tripmart.operators.running import exact_quantiles
from tripmart.operators.skew import join_lookup
from tripmart.runtime import run_concurrently
from tripmart.schemas import AMOUNT_COLUMNS, LOCATION_ID_COLUMNS
from tripmart.sources.store import Snapshot, Table, TableStore
from tripmart.warehouse.staging import valid_trips

ROUTE_BASELINES = Table("route_norms", LOCATION_ID_COLUMNS)
BILLING_PATTERNS = Table("billing_habits", ("vendorid", "gap_cents"))

# asinh grows like a logarithm but is defined at zero.
SIGNALS = {
    "distance_for_route": "asinh(trip_distance) - usual_distance",
    "duration_for_route": "ln(seconds) - usual_duration",
    "speed": "asinh(try_divide(trip_distance * 3600, seconds))",
    "fare_for_tariff": "asinh(fare_amount) - asinh(abs(predicted_fare))",
    "tip_for_fare": "asinh(tip_amount / (fare_amount + 1))",
    "total_against_parts": "IF(is_habit, 0D, asinh(abs(gap_cents) / 100))",
}
_MIN_ROUTE_TRIPS = 5
# Minimum share and count of a vendor's trips for a billing gap to count as a billing pattern.
_MIN_HABIT_SHARE, _MIN_HABIT_TRIPS = 0.02, 20
# Floor the scale so that a signal that is nearly always 0 does not flag one-cent deviations.
_MIN_SCALE = 0.1
# Distance between the 10th and 90th percentiles of a normal distribution, in standard deviations.
_DECILE_RANGE = 2.563


def train(raw_df: DataFrame, path: str) -> Snapshot:
    """Fit and save the baselines and the percentiles of each signal."""
    with TableStore(raw_df.sparkSession, path).update(start_empty=True) as draft:
        jobs = {
            "tariffs": lambda: draft.write(fares.TARIFFS, fares.fit_tariffs(raw_df)),
            "routes": lambda: draft.write(
                ROUTE_BASELINES, _compute_route_baselines(raw_df)
            ),
            "habits": lambda: draft.write(
                BILLING_PATTERNS, _find_billing_patterns(raw_df)
            ),
        }
        run_concurrently(draft.spark, jobs)
        draft.properties["ranges"] = _compute_signal_percentiles(
            _compute_signals(raw_df, draft)
        )
    return draft


def load(spark: SparkSession, path: str) -> Snapshot:
    return TableStore(spark, path).snapshot()


def score(raw_df: DataFrame, model: Snapshot, threshold: float = 6.0) -> DataFrame:
    """Score each valid trip by the signal with the largest absolute robust z-score.

    ``main_signal`` names that signal. A refund is scored like the charge it reverses.
    """
    signals = _compute_signals(raw_df, model)
    z_scores = []
    for name in SIGNALS:
        p10, median, p90 = model.properties["ranges"].get(name, (0.0, 0.0, 0.0))
        scale = max((p90 - p10) / _DECILE_RANGE, _MIN_SCALE)
        z_score = f"abs({name} - {literal(median)}) / {literal(scale)}"
        z_scores.append(f"named_struct('strength', {z_score}, 'signal', '{name}')")
    return with_sql_columns(
        signals, strongest=f"greatest({', '.join(z_scores)})"
    ).selectExpr(
        "trip_id",
        "strongest.strength AS anomaly_score",
        "strongest.signal AS main_signal",
        f"strongest.strength > {threshold} AS is_anomaly",
    )


def _with_billing_gap(raw_df: DataFrame) -> DataFrame:
    """Return valid trips with ``gap_cents``, the total minus the sum of its components.

    Distance, fare and tip are coerced to finite, non-negative values.
    """

    def clamp(expr: str) -> str:
        return f"greatest(least(nanvl(nvl({expr}, 0), 0), 1E7), -1E7)"

    component_sum = " + ".join(
        f"nvl({c}, 0)" for c in AMOUNT_COLUMNS if c != "total_amount"
    )
    return with_sql_columns(
        valid_trips(raw_df),
        gap_cents=f"BIGINT(rint({clamp(f'total_amount - ({component_sum})')} * 100))",
        trip_distance=f"greatest({clamp('trip_distance')}, 0)",
        **{c: f"abs({clamp(c)})" for c in ("fare_amount", "tip_amount")},
    )


def _compute_route_baselines(raw_df: DataFrame) -> DataFrame:
    return aggregate(
        fares.filter_billable_trips(raw_df)
        .dropna(subset=LOCATION_ID_COLUMNS)
        .groupBy(*LOCATION_ID_COLUMNS),
        route_trips="count(*)",
        usual_distance="avg(asinh(trip_distance))",
        usual_duration="avg(ln(seconds))",
    ).filter(f"route_trips >= {_MIN_ROUTE_TRIPS}")


def _find_billing_patterns(raw_df: DataFrame) -> DataFrame:
    gaps = aggregate(
        _with_billing_gap(raw_df).groupBy(*BILLING_PATTERNS.key), trips="count(*)"
    )
    vendor_totals = aggregate(gaps.groupBy("vendorid"), vendor_trips="sum(trips)")
    return (
        gaps.filter(f"trips >= {_MIN_HABIT_TRIPS}")
        .join(vendor_totals, "vendorid")
        .filter(f"trips >= {_MIN_HABIT_SHARE} * vendor_trips")
        .selectExpr(*BILLING_PATTERNS.key, "true AS is_habit")
    )


def _compute_signals(raw_df: DataFrame, model: Snapshot) -> DataFrame:
    trips = fares.with_expected_fare(
        _with_billing_gap(raw_df), model.read(fares.TARIFFS)
    )
    for table in (ROUTE_BASELINES, BILLING_PATTERNS):
        trips = join_lookup(trips, model.read(table), table.key)
    return with_sql_columns(trips, **SIGNALS).select("trip_id", *SIGNALS)


def _compute_signal_percentiles(signals: DataFrame) -> dict[str, list[float]]:
    """Return the 10th, 50th and 90th percentiles of each signal, to two decimal places."""
    names = list(SIGNALS)
    scaled_exprs = ", ".join(f"INT(rint({name} * 100))" for name in names)
    values = signals.selectExpr(f"posexplode(array({scaled_exprs})) AS (signal, value)")
    deciles = {f"decile_{n}": Fraction(n, 10) for n in (1, 5, 9)}
    quantile_rows = exact_quantiles(
        values, ["signal"], "value", deciles, band_width=1000
    ).collect()
    return {
        names[row.signal]: [row[decile] / 100 for decile in deciles]
        for row in quantile_rows
    }
