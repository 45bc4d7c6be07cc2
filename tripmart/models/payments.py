"""Logistic regression for the probability that a trip is paid in cash rather than by card.

Amounts are excluded from the features: only card tips are recorded, so they would leak the label.
"""

from __future__ import annotations

import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession

from tripmart.functions import clock, labels
from tripmart.functions.sql import aggregate, with_sql_columns
from tripmart.runtime import materialize
from tripmart.warehouse.staging import valid_trips

log = logging.getLogger(__name__)

# All features are categorical. Feature hashing handles null and unseen values without errors.
FEATURES = {
    "pickup_zone": "pulocationid",
    "dropoff_zone": "dolocationid",
    "rate": "ratecodeid",
    "party": labels.passenger_group("passenger_count"),
    "time_of_day": clock.time_bucket("pickup_hour"),
    "distance_band": "IF(trip_distance BETWEEN 0 AND 100, floor(log2(trip_distance + 0.25)), NULL)",
}
_NUM_HASH_FEATURES = 2**15
# L2 penalty, divided by the trip count so that regularization weakens as the training set grows.
_PENALTY = 2.0
_SCORE_BINS = 10_000


def train(raw_df: DataFrame, path: str) -> PipelineModel:
    """Fit the model and save it to ``path``, which must not already exist."""
    model = _fit(raw_df)
    model.save(path)
    return model


def load(spark: SparkSession, path: str) -> PipelineModel:
    return PipelineModel.read().session(spark).load(path)


def score(raw_df: DataFrame, model: PipelineModel) -> DataFrame:
    """Return the ``is_cash`` label and ``cash_probability`` for each card or cash trip.

    Probabilities are null if the model had no training data.
    """
    trips = _prepare_payment_features(raw_df)
    if not model.stages:
        return trips.selectExpr(
            "trip_id", "is_cash", "DOUBLE(NULL) AS cash_probability"
        )
    cash_probability = vector_to_array("probability")[1].alias("cash_probability")
    return model.transform(trips).select("trip_id", "is_cash", cash_probability)


def report_accuracy(scored: DataFrame) -> dict[str, float | None]:
    """Log and return calibration metrics and ROC AUC, computed from finely binned scores."""
    binned = with_sql_columns(
        scored.dropna(), bin=f"floor(cash_probability * {_SCORE_BINS})"
    )
    bins = aggregate(
        binned.groupBy("bin"),
        cash="DOUBLE(count_if(is_cash))",
        card="DOUBLE(count_if(NOT is_cash))",
        expected="sum(cash_probability)",
    )
    metrics_df = aggregate(
        with_sql_columns(bins, cards_below="sum(card) OVER (ORDER BY bin) - card / 2"),
        cash_share="sum(cash) / sum(cash + card)",
        mean_probability="sum(expected) / sum(cash + card)",
        area_under_roc="try_divide(sum(cash * cards_below), sum(cash) * sum(card))",
    )
    metrics = metrics_df.first().asDict()
    log.info("cash_probability against is_cash: %s", metrics)
    return metrics


def _fit(raw_df: DataFrame) -> PipelineModel:
    """Fit the pipeline, or return one with no stages if there are no card or cash trips.

    Trips with the same features and label become one weighted row, so iterations avoid a rescan.
    """
    train_df = materialize(
        aggregate(
            _prepare_payment_features(raw_df).groupBy(*FEATURES, "is_cash"),
            trips="DOUBLE(count(*))",
        )
    )
    num_trips = aggregate(train_df, trips="sum(trips)").first().trips
    if not num_trips:
        return PipelineModel([])
    hasher = FeatureHasher(
        inputCols=list(FEATURES),
        categoricalCols=list(FEATURES),
        outputCol="features",
        numFeatures=_NUM_HASH_FEATURES,
    )
    regression = LogisticRegression(
        family="binomial",
        weightCol="trips",
        regParam=_PENALTY / num_trips,
        standardization=False,
        maxIter=25,
        tol=1e-4,
    )
    return Pipeline(stages=[hasher, regression]).fit(
        with_sql_columns(train_df, label="DOUBLE(is_cash)")
    )


def _prepare_payment_features(raw_df: DataFrame) -> DataFrame:
    trips = valid_trips(raw_df).filter(
        f"payment_type IN ({labels.CARD}, {labels.CASH})"
    )
    feature_exprs = (f"{expr} AS {name}" for name, expr in FEATURES.items())
    return trips.selectExpr(
        "trip_id", f"payment_type = {labels.CASH} AS is_cash", *feature_exprs
    )
