"""Predict trip duration from features available at pickup.

Log duration is modeled as a sum of effects, one per factor. Factors are fitted sequentially to the
mean residual of the preceding ones, with shrinkage toward 0 for levels with few trips. An unseen
route therefore still gets its pickup zone, dropoff zone and hour effects.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tripmart.functions import clock
from tripmart.functions.sql import aggregate, with_sql_columns, literal
from tripmart.models.training import HAS_PLAUSIBLE_DURATION
from tripmart.operators.skew import join_lookup
from tripmart.runtime import materialize
from tripmart.schemas import LOCATION_ID_COLUMNS
from tripmart.sources.store import Table, TableStore
from tripmart.warehouse.staging import valid_trips

DURATION_EFFECTS = Table("duration_effects", ("factor", "level"))

# SQL expression for each factor's level, ordered from coarse to fine. Routes are undirected.
FACTORS = {
    "pickup_zone": "pulocationid",
    "dropoff_zone": "dolocationid",
    "route": "xxhash64(sort_array(array(pulocationid, dolocationid)))",
    "hour": "pickup_hour + IF(is_weekend, 24L, 0L)",
}
_OVERALL = "overall"
# Shrinkage pseudocount: each level's mean includes this many extra trips with zero residual.
_PRIOR_TRIPS = 1


def train(raw_df: DataFrame, path: str) -> DataFrame:
    """Fit and save the ``effect`` of each ``level`` of each ``factor``, scanning the trips once."""
    stats_df = materialize(
        aggregate(
            _prepare_duration_features(raw_df).groupBy(
                *LOCATION_ID_COLUMNS, "pickup_hour", "is_weekend"
            ),
            trips="count(*)",
            log_seconds="avg(ln(seconds))",
        )
    )
    intercept = (
        aggregate(stats_df, mean="sum(trips * log_seconds) / sum(trips)").first().mean
    )
    effect_dfs = [
        raw_df.sparkSession.sql(
            f"SELECT '{_OVERALL}' AS factor, 0L AS level, DOUBLE({literal(intercept)}) AS effect"
        )
    ]
    stats_df = with_sql_columns(stats_df, estimate=f"DOUBLE({literal(intercept)})")
    for factor, level_expr in FACTORS.items():
        levels_df = with_sql_columns(
            stats_df, factor=literal(factor), level=level_expr
        ).dropna(subset="level")
        effect_expr = (
            f"sum(trips * (log_seconds - estimate)) / (sum(trips) + {_PRIOR_TRIPS})"
        )
        fitted_df = aggregate(levels_df.groupBy("factor", "level"), effect=effect_expr)
        effect_dfs.append(materialize(fitted_df))
        stats_df = _add_effects(stats_df, effect_dfs[-1], [factor])
    model_df = reduce(DataFrame.union, effect_dfs)
    return TableStore(raw_df.sparkSession, path).save(DURATION_EFFECTS, model_df)


def load(spark: SparkSession, path: str) -> DataFrame:
    return TableStore(spark, path).read(DURATION_EFFECTS)


def score(raw_df: DataFrame, effects_df: DataFrame) -> DataFrame:
    """Return actual and predicted seconds for each trip with a plausible duration.

    Predictions are null if the model had no training data.
    """
    intercept = effects_df.filter(f"factor = '{_OVERALL}'").first().effect
    trips_df = with_sql_columns(
        _prepare_duration_features(raw_df), estimate=f"DOUBLE({literal(intercept)})"
    )
    return _add_effects(trips_df, effects_df, FACTORS).selectExpr(
        "trip_id", "seconds", "exp(estimate) AS predicted_seconds"
    )


def _prepare_duration_features(raw_df: DataFrame) -> DataFrame:
    trips_df = valid_trips(raw_df).filter(HAS_PLAUSIBLE_DURATION)
    return trips_df.selectExpr(
        "trip_id",
        "seconds",
        *LOCATION_ID_COLUMNS,
        "pickup_hour",
        f"{clock.is_weekend('pickup_date')} is_weekend",
    )


def _add_effects(
    rows: DataFrame, effects_df: DataFrame, factors: Iterable[str]
) -> DataFrame:
    for factor in factors:
        lookup_df = effects_df.filter(f"factor = '{factor}'").select("level", "effect")
        joined_df = join_lookup(
            with_sql_columns(rows, level=FACTORS[factor]), lookup_df, ["level"]
        )
        rows = with_sql_columns(
            joined_df, estimate="estimate + coalesce(effect, 0)"
        ).drop("level", "effect")
    return rows
