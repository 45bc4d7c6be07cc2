"""Queries that fit a model, save it, and score trips or zones with it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripmart.models import anomalies, demand, durations, fares, payments, training
from tripmart.plans import defaults
from tripmart.plans.inputs import Inputs, create_store
from tripmart.runtime import materialize, work_folder


def fare_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a fare model on earlier months and predict fares for later trips."""
    train_df, test_df = _split(spark, data_dir)
    scored = fares.score(test_df, fares.train(train_df, work_folder(spark, "model")))
    training.report_errors(scored, "fare_amount", "predicted_fare")
    return scored


def duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a duration model on earlier months and predict later trips' durations at pickup."""
    train_df, test_df = _split(spark, data_dir)
    scored = durations.score(
        test_df, durations.train(train_df, work_folder(spark, "model"))
    )
    training.report_errors(scored, "seconds", "predicted_seconds")
    return scored


def cash_payment_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on earlier months and predict cash payment probability for later trips."""
    train_df, test_df = _split(spark, data_dir)
    model = payments.train(train_df, work_folder(spark, "model"))
    scored = materialize(payments.score(test_df, model))
    payments.report_accuracy(scored)
    return scored


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save two weeks of hourly pickup forecasts per zone, along with the actual counts."""
    forecast = demand.demand_forecast(
        Inputs(spark, data_dir).raw(),
        defaults.FORECAST_HISTORY,
        defaults.FORECAST_HORIZON,
    )
    stored = create_store(spark, "forecast").save(demand.DEMAND_FORECAST, forecast)
    training.report_errors(stored, "trips", "forecast_trips")
    return stored


def zone_demand_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster zones by daily demand profile, save the centroids and return each zone's cluster."""
    assignments, centroids = demand.zone_demand_clusters(Inputs(spark, data_dir).raw())
    create_store(spark, "clusters").save(demand.CLUSTER_CENTRES, centroids)
    return assignments


def trip_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train an anomaly detection model and return an anomaly score for every valid trip."""
    raw = Inputs(spark, data_dir).raw()
    return anomalies.score(raw, anomalies.train(raw, work_folder(spark, "model")))


def _split(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return training.split_by_date(
        Inputs(spark, data_dir).raw(), defaults.FIRST_SCORED_DAY
    )
