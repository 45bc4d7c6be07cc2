"""Models beat naive guesses on held-out trips, ignore those trips, and cope with odd input."""

from __future__ import annotations

import math
import random
from datetime import date, datetime, timedelta
from types import SimpleNamespace

import numpy as np
import pytest

from tests.awkward import INF, NAN
from tests.support import assert_same_rows, df_from_records, make_trip, collect_tuples
from tripmart.functions.sql import with_sql_columns
from tripmart.models import anomalies, demand, durations, fares, payments, training
from tripmart.period import Period
from tripmart.plans import defaults, models
from tripmart.schemas import AMOUNT_COLUMNS
from tripmart.warehouse.staging import valid_trips

UNKNOWN_CATEGORY_TRIPS = [
    make_trip(1, pulocationid=None, dolocationid=None, ratecodeid=None, vendorid=None),
    make_trip(
        2, pulocationid=2**60, dolocationid=-5, ratecodeid=77, passenger_count=2**40
    ),
]


@pytest.fixture(scope="module")
def earlier(ordinary):
    return training.split_by_date(ordinary.raw(), defaults.FIRST_SCORED_DAY)[0]


def test_the_split_leaves_no_trip_on_both_sides(spark):
    raw = df_from_records(
        spark,
        [make_trip(1, "2025-07-31 23:59:59.9"), make_trip(2, "2025-08-01 00:00:00")],
    )
    sides = training.split_by_date(raw, date(2025, 8, 1))
    assert [collect_tuples(side, "trip_id") for side in sides] == [[(1,)], [(2,)]]


def test_fares_on_later_trips(spark, ordinary, earlier):
    scored = models.fare_model(spark, ordinary.folder).toPandas()
    median = (
        fares.filter_billable_trips(earlier)
        .select("fare_amount")
        .toPandas()
        .fare_amount.median()
    )

    later = ordinary.raw().join(earlier, "trip_id", "left_anti")
    assert len(scored) == fares.filter_billable_trips(later).count()
    error = (scored.predicted_fare - scored.fare_amount).abs().mean(skipna=False)
    assert error < 0.1 * (scored.fare_amount - median).abs().mean()


def test_tariffs_are_recovered_despite_mistyped_fares(spark):
    draw = random.Random(5)
    records = []
    for n in range(400):
        miles = draw.uniform(1, 9)
        minutes = draw.randrange(2, 40)
        rate = draw.choice([1, 2])
        fare = (
            480.0 if n < 4 else 70.0 if rate == 2 else 3 + 2.5 * miles + 0.5 * minutes
        )
        fields = {"trip_distance": miles, "ratecodeid": rate, "fare_amount": fare}
        records.append(make_trip(n, seconds=60 * minutes, **fields))

    tariffs = (
        fares.fit_tariffs(df_from_records(spark, records))
        .dropna()
        .orderBy("ratecodeid")
    )

    metered, flat = collect_tuples(tariffs, "base", "per_mile", "per_minute")
    assert metered == pytest.approx((3, 2.5, 0.5), abs=0.05)
    assert flat == pytest.approx((70, 0, 0), abs=0.05)


def test_durations_on_later_trips(spark, ordinary, earlier):
    scored = models.duration_model(spark, ordinary.folder).toPandas()
    learned = (
        valid_trips(earlier).where(training.HAS_PLAUSIBLE_DURATION).select("seconds")
    )

    error = (scored.predicted_seconds - scored.seconds).abs().mean(skipna=False)
    assert (
        error
        < 0.5 * (scored.seconds - learned.toPandas().seconds.median()).abs().mean()
    )


def test_cash_on_later_trips(spark, ordinary):
    scored = models.cash_payment_model(spark, ordinary.folder)
    rows = scored.toPandas()
    cash = rows.is_cash.sum()
    card = (~rows.is_cash).sum()
    area = (
        (rows.cash_probability.rank()[rows.is_cash].sum() - cash * (cash + 1) / 2)
        / cash
        / card
    )

    assert area > 0.68
    assert rows.cash_probability.mean(skipna=False) == pytest.approx(
        rows.is_cash.mean(), abs=0.02
    )
    assert payments.report_accuracy(scored)["area_under_roc"] == pytest.approx(
        area, abs=0.001
    )


@pytest.mark.parametrize(
    "kind", [fares, durations, payments], ids=lambda kind: kind.__name__
)
def test_a_saved_model_scores_strangers_without_their_amounts(
    spark, awkward, tmp_path, kind
):
    path = str(tmp_path / "model")
    trained = kind.train(awkward.raw(), path)
    strangers = df_from_records(spark, UNKNOWN_CATEGORY_TRIPS)
    repriced = with_sql_columns(strangers, **dict.fromkeys(AMOUNT_COLUMNS, "99D"))

    scores = [row[-1] for row in sorted(collect_tuples(kind.score(strangers, trained)))]

    assert len(scores) == 2 and all(0 < score < INF for score in scores)
    rescored = kind.score(repriced, kind.load(spark, path))
    assert [row[-1] for row in sorted(collect_tuples(rescored))] == scores


@pytest.mark.parametrize(
    "kind", [fares, durations, payments], ids=lambda kind: kind.__name__
)
def test_one_training_trip_is_enough_and_none_gives_nulls(spark, tmp_path, kind):
    def scores(name: str, *records) -> list:
        model = kind.train(df_from_records(spark, records), str(tmp_path / name))
        return [
            row[-1]
            for row in collect_tuples(
                kind.score(df_from_records(spark, UNKNOWN_CATEGORY_TRIPS), model)
            )
        ]

    assert scores("none") == [None, None]
    assert all(map(math.isfinite, scores("one", make_trip(9))))


def test_the_forecast_beats_each_zones_mean_and_cannot_see_ahead(spark, ordinary):
    history = defaults.FORECAST_HISTORY
    horizon = defaults.FORECAST_HORIZON
    forecast = models.demand_forecast(spark, ordinary.folder)
    rows = forecast.toPandas()
    past = valid_trips(ordinary.raw(history)).select("pulocationid").dropna().toPandas()
    hourly_mean = past.pulocationid.value_counts() / (24 * len(history.days))

    assert rows.groupby("pulocationid").hour_start.nunique().to_dict() == dict.fromkeys(
        hourly_mean.index, 336
    )
    assert rows.forecast_trips.between(0, INF, inclusive="left").all()
    naive = ((rows.pulocationid.map(hourly_mean) - rows.trips) ** 2).sum()
    assert ((rows.forecast_trips - rows.trips) ** 2).sum() < 0.95 * naive
    blind = demand.demand_forecast(ordinary.raw(history), history, horizon).toPandas()
    order = ["pulocationid", "hour_start"]
    assert np.allclose(
        *(table.sort_values(order).forecast_trips for table in (blind, rows))
    )


def test_a_steady_week_is_forecast_as_it_was_and_unseen_weekdays_as_the_mean(spark):
    monday = date(2025, 6, 2)
    rush = [make_trip(n, f"{monday} 08:30") for n in range(48)]
    raw = df_from_records(spark, [*rush, make_trip(48, "2025-06-09 08:00")])
    horizon = Period(monday + timedelta(days=6), monday + timedelta(days=7))

    forecast = demand.demand_forecast(raw, Period(monday, monday), horizon).orderBy(
        "hour_start"
    )

    sunday = [(0, 2.0)] * 24
    next_monday = [(0, 0.0)] * 8 + [(1, 48.0)] + [(0, 0.0)] * 15
    assert collect_tuples(forecast, "trips", "forecast_trips") == sunday + next_monday


def test_clusters_are_tight_and_every_zone_is_with_its_nearest_centre(spark, ordinary):
    zones = (
        models.zone_demand_clusters(spark, ordinary.folder)
        .toPandas()
        .set_index("pulocationid")
    )
    trips = (
        valid_trips(ordinary.raw())
        .select("pulocationid", "pickup_hour")
        .dropna()
        .toPandas()
    )
    counts = trips.value_counts().unstack(fill_value=0).sort_index(axis=1)
    assert set(zones.index) == set(counts.index[counts.sum(axis=1) >= 20])
    counts = counts.loc[zones.index]
    profiles = counts.div(zones.trips, axis=0)
    centres = profiles.groupby(zones.cluster_id).mean()
    distances = np.linalg.norm(profiles.values[:, None] - centres.values, axis=2)

    assert len(centres) == 4
    assert list(zones.peak_hour) == list(counts.idxmax(axis=1))
    assert all(
        name == members.index.min() for name, members in zones.groupby("cluster_id")
    )
    assert list(zones.distance) == pytest.approx(distances.min(axis=1))
    assert (zones.distance**2).sum() <= 0.7 * (
        (profiles - profiles.mean()) ** 2
    ).values.sum()


@pytest.mark.parametrize(
    ("hours", "clusters"), [([8, 8], [0, 0]), ([8, 22, 8, 3], [0, 1, 0, 3])]
)
def test_there_are_no_more_clusters_than_profiles(spark, hours, clusters):
    pickups = [datetime(2025, 7, 1, hour) for hour in hours]
    raw = df_from_records(
        spark,
        [make_trip(n, pickup, pulocationid=n) for n, pickup in enumerate(pickups)],
    )
    zones, centres = demand.zone_demand_clusters(raw, min_trips=1)

    found = collect_tuples(zones.orderBy("pulocationid"), "cluster_id", "distance")
    assert found == [(cluster, 0) for cluster in clusters]
    assert centres.count() == len(set(clusters))


def test_clustering_gives_up_if_a_cluster_stays_empty(spark, monkeypatch):
    lopsided = SimpleNamespace(summary=SimpleNamespace(clusterSizes=[2, 0]))
    monkeypatch.setattr(demand.KMeans, "fit", lambda *arguments: lopsided)
    raw = df_from_records(
        spark, [make_trip(n, datetime(2025, 7, 1, n), pulocationid=n) for n in range(2)]
    )

    with pytest.raises(RuntimeError, match="all 2 clusters"):
        demand.zone_demand_clusters(raw, min_trips=1)


def test_planted_faults_stand_out_and_are_explained(spark, ordinary, tmp_path):
    anomalies.train(ordinary.raw(), str(tmp_path))
    model = anomalies.load(spark, str(tmp_path))
    scores = anomalies.score(ordinary.raw(), model)
    usual = scores.join(ordinary.raw(), "trip_id").where(
        "ratecodeid = 1 AND fare_amount > 10"
    )
    normal = usual.orderBy("anomaly_score", "trip_id").first().asDict()

    def raised(amount: str, by: float) -> dict:
        return {
            amount: normal[amount] + by,
            "total_amount": normal["total_amount"] + by,
        }

    # The faults are made up for the test, each by changing one ordinary trip.
    faults = {
        "fare_for_tariff": raised("fare_amount", 200),
        "tip_for_fare": raised("tip_amount", 400),
        "total_against_parts": {"total_amount": normal["total_amount"] + 50},
    }
    records = [
        normal | change | {"trip_id": n} for n, change in enumerate(faults.values())
    ]
    records.append(normal | {"trip_id": 9, "trip_distance": 1e308, "extra": NAN})
    found = (
        anomalies.score(df_from_records(spark, records), model)
        .orderBy("trip_id")
        .collect()
    )

    assert all(row.is_anomaly and math.isfinite(row.anomaly_score) for row in found)
    assert [row.main_signal for row in found[:-1]] == list(faults)
    assert_same_rows(
        scores.select("trip_id"), valid_trips(ordinary.raw()).select("trip_id")
    )
    assert 0 < scores.where("is_anomaly").count() < 0.05 * scores.count()
