"""Demand forecasting and zone clustering based on each zone's weekly and daily seasonality."""

from __future__ import annotations

from collections import Counter
from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame

from tripmart.analytics.traffic import hourly_pickups
from tripmart.functions import clock
from tripmart.functions.sql import aggregate, with_sql_columns, look_up
from tripmart.operators.series import fill_series
from tripmart.period import Period
from tripmart.runtime import materialize, run_concurrently
from tripmart.sources.store import Table
from tripmart.warehouse.staging import valid_trips

DEMAND_FORECAST = Table("demand_forecast", ("pulocationid", "hour_start"))
CLUSTER_CENTRES = Table("cluster_centres", ("cluster_id",))

_HOURS = range(24)
_HOUR_OF_WEEK = f"weekday({clock.date_from_seconds('hour')}) * 24 + {clock.hour_from_seconds('hour')}"
# Prior strength: the expected trip count at which a zone's profile and its prior have equal weight.
_DAILY_PROFILE_PRIOR = 5
_WEEKLY_PROFILE_PRIOR = 50
_RESTARTS = 4
_MAX_ATTEMPTS = 5


def estimate_weekly_rates(raw_df: DataFrame, history: Period) -> DataFrame:
    """Estimate each zone's pickup ``rate`` for each of the 168 hours of the week.

    Start from the citywide weekly profile scaled to the zone's volume. Adjust it toward the zone's
    weekday and weekend profiles, then its full weekly profile, weighting each step by trip volume.
    """
    pickups = with_sql_columns(
        hourly_pickups(raw_df, history), hour_of_week=_HOUR_OF_WEEK
    )
    observed = aggregate(
        pickups.groupBy("pulocationid", "hour_of_week"), trips="sum(trips)"
    )
    weekly = with_sql_columns(
        fill_series(observed, ["pulocationid"], "hour_of_week", range(7 * 24)),
        city_trips="sum(trips) OVER (PARTITION BY hour_of_week)",
    )
    zone_window = "(PARTITION BY pulocationid)"
    weekly = with_sql_columns(
        weekly,
        expected=f"city_trips / sum(city_trips) OVER {zone_window} * sum(trips) OVER {zone_window}",
        flat_rate=f"sum(trips) OVER {zone_window} / {24 * len(history.days)}",
    )
    profile_window = (
        "(PARTITION BY pulocationid, hour_of_week % 24, hour_of_week >= 5 * 24)"
    )
    weekly = with_sql_columns(
        weekly,
        expected=f"expected * (sum(trips) OVER {profile_window} + {_DAILY_PROFILE_PRIOR})"
        f" / (sum(expected) OVER {profile_window} + {_DAILY_PROFILE_PRIOR})",
    )
    smoothed = f"expected * (trips + {_WEEKLY_PROFILE_PRIOR}) / (expected + {_WEEKLY_PROFILE_PRIOR})"
    occurrences = look_up(
        "hour_of_week div 24", Counter(day.weekday() for day in history.days)
    )
    return weekly.selectExpr(
        "pulocationid",
        "hour_of_week",
        f"coalesce({smoothed} / {occurrences}, flat_rate) AS rate",
    )


def demand_forecast(raw_df: DataFrame, history: Period, horizon: Period) -> DataFrame:
    """Return hourly forecast and actual pickups over ``horizon`` for the zones in ``history``."""
    hour_offset = horizon.first.weekday() * 24
    first_hour = (
        f"{horizon.start_second} + pmod(hour_of_week - {hour_offset}, 168) * 3600L"
    )
    forecast = (
        with_sql_columns(estimate_weekly_rates(raw_df, history), first_hour=first_hour)
        .filter(f"first_hour < {horizon.end_second}")
        .selectExpr(
            "pulocationid",
            "rate",
            f"explode(sequence(first_hour, {horizon.end_second - 1}, {clock.WEEK})) AS hour",
        )
    )
    return forecast.join(
        hourly_pickups(raw_df, horizon), ["pulocationid", "hour"], "left"
    ).selectExpr(
        "pulocationid",
        f"{clock.from_seconds('hour')} AS hour_start",
        "coalesce(trips, 0) AS trips",
        "rate AS forecast_trips",
    )


def build_daily_profiles(raw_df: DataFrame, min_trips: int = 20) -> DataFrame:
    """Return ``trips``, ``peak_hour`` and ``profile`` for each zone with at least ``min_trips``.

    ``profile`` holds the share of the zone's trips in each of the 24 hours.
    """
    trips = valid_trips(raw_df).dropna(subset="pulocationid")
    hourly = aggregate(trips.groupBy("pulocationid", "pickup_hour"), trips="count(*)")
    hour_sums = ", ".join(f"sum(IF(pickup_hour = {hour}, trips, 0))" for hour in _HOURS)
    zones = aggregate(
        hourly.groupBy("pulocationid"), trips="sum(trips)", n=f"array({hour_sums})"
    )
    return zones.filter(f"trips >= {min_trips}").selectExpr(
        "pulocationid",
        "trips",
        "INT(array_position(n, array_max(n)) - 1) AS peak_hour",
        "transform(n, in_hour -> in_hour / trips) AS profile",
    )


def zone_demand_clusters(
    raw_df: DataFrame, k: int = 4, min_trips: int = 20
) -> tuple[DataFrame, DataFrame]:
    """Cluster zones by daily demand profile and return the assignments and centroids.

    Each cluster's id is its lowest zone id. ``k`` is capped at the number of distinct profiles.
    """
    profiles = materialize(
        build_daily_profiles(raw_df, min_trips).sortWithinPartitions("pulocationid")
    )
    k = min(k, profiles.select("profile").distinct().count())
    if k > 1:
        features_df = profiles.withColumn("features", array_to_vector("profile"))
        assignments = _fit_best_kmeans(features_df, k).transform(features_df)
    else:
        assignments = with_sql_columns(profiles, prediction="0")
    centroids = aggregate(
        assignments.groupBy("prediction"),
        cluster_id="min(pulocationid)",
        zones="count(*)",
        centre=f"array({', '.join(f'avg(profile[{hour}])' for hour in _HOURS)})",
    )
    squared_diffs = "zip_with(profile, centre, (own, mean) -> pow(own - mean, 2))"
    zones = assignments.join(centroids, "prediction").selectExpr(
        "pulocationid",
        "trips",
        "peak_hour",
        "cluster_id",
        f"sqrt(aggregate({squared_diffs}, 0D, (total, square) -> total + square)) AS distance",
    )
    return zones, centroids.drop("prediction")


def _fit_best_kmeans(features_df: DataFrame, k: int) -> KMeansModel:
    """Fit k-means with several seeds and return the lowest-cost model with no empty clusters."""
    for attempt in range(_MAX_ATTEMPTS):
        seeds = range(attempt * _RESTARTS, (attempt + 1) * _RESTARTS)
        kmeans = KMeans(k=k, initSteps=2 + attempt, maxIter=300, tol=1e-9)
        jobs = {
            seed: partial(kmeans.fit, features_df, {kmeans.seed: seed})
            for seed in seeds
        }
        models = run_concurrently(features_df.sparkSession, jobs).values()
        if valid_models := [
            m for m in models if sum(map(bool, m.summary.clusterSizes)) == k
        ]:
            return min(valid_models, key=lambda m: m.summary.trainingCost)
    raise RuntimeError(f"No run of k-means filled all {k} clusters; ask for fewer")
