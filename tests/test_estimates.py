"""Test that estimates match exact results within their stated error bounds."""

from __future__ import annotations

import math
from datetime import date

import pandas as pd
import pytest

from tripmart.analytics import estimates
from tripmart.period import Period
from tripmart.plans import analytics
from tripmart.schemas import LOCATION_ID_COLUMNS
from tripmart.warehouse.staging import valid_trips


@pytest.fixture(params=["ordinary", "awkward"])
def inputs(request):
    return request.getfixturevalue(request.param)


def test_approx_quantiles_are_within_rank_error(spark, inputs):
    trips_df = valid_trips(inputs.raw(), "total_amount").dropna(subset="pulocationid")
    trips_df = trips_df.select("pulocationid", "total_amount").toPandas()
    groups = {
        None: trips_df,
        **{zone: group for zone, group in trips_df.groupby("pulocationid")},
    }

    actual = analytics.approx_total_quantiles(spark, inputs.folder).collect()

    assert {row.pulocationid: row.trips for row in actual} == {
        z: len(g) for z, g in groups.items()
    }
    for row in actual:
        totals = groups[row.pulocationid].total_amount.dropna()
        for name, q in estimates.TICKET_QUANTILES.items():
            assert (totals == row[name]).any()
            assert (totals < row[name]).sum() <= (q + 0.002) * len(totals) + 1
            assert (totals <= row[name]).sum() >= (q - 0.002) * len(totals) - 1


def test_approx_distinct_routes_are_within_tolerance_for_any_date_range(
    spark, inputs, store
):
    trips_df = valid_trips(inputs.raw()).selectExpr(
        "STRING(pickup_date) AS day", *LOCATION_ID_COLUMNS
    )
    trips_df = trips_df.dropna().toPandas()

    def assert_close(row, period_df: pd.DataFrame) -> None:
        exact_count = len(period_df.drop_duplicates(list(LOCATION_ID_COLUMNS)))
        assert row.trips == len(period_df) and abs(row.routes - exact_count) <= max(
            2, 0.05 * exact_count
        )

    actual = analytics.approx_distinct_routes(spark, inputs.folder).collect()
    assert sorted(row.period for row in actual) == sorted(
        {*trips_df.day, *trips_df.day.str[:7], "all"}
    )
    for row in actual:
        assert_close(
            row, trips_df[trips_df.day.str.startswith(row.period.removeprefix("all"))]
        )

    sketches_df = store.save(
        estimates.ROUTE_SKETCHES, estimates.daily_route_sketches(inputs.raw())
    )
    for period in (Period(date(2025, 6, 20), date(2025, 7, 10)), Period.month(1999, 1)):
        row = estimates.estimate_routes_in_period(sketches_df, period).first()
        assert_close(
            row, trips_df[trips_df.day.between(str(period.first), str(period.last))]
        )


def test_revenue_estimates_match_sample_statistics_and_meet_error_bounds(inputs):
    sample_size = 100
    sample_df = estimates.revenue_sample(inputs.staged(), per_borough=sample_size)
    sample_pdf = sample_df.toPandas()
    trips_pdf = inputs.staged().select("pu_borough", "total_amount").toPandas()

    actual = estimates.sampled_revenue_estimate(sample_df).collect()

    assert {
        row.borough: row.trips for row in actual
    } == trips_pdf.pu_borough.value_counts().to_dict()
    for row in actual:
        totals = trips_pdf.total_amount[trips_pdf.pu_borough == row.borough].astype(
            float
        )
        assert row.sampled == min(row.trips, sample_size)
        if row.sampled == row.trips:
            assert (row.est_revenue, row.std_error) == (pytest.approx(totals.sum()), 0)
            continue
        sample_totals = sample_pdf.total_amount[
            sample_pdf.borough == row.borough
        ].astype(float)
        factor = row.trips * math.sqrt((1 - sample_size / row.trips) / sample_size)
        assert row.est_revenue == pytest.approx(row.trips * sample_totals.mean())
        assert row.std_error == pytest.approx(factor * sample_totals.std())
        tolerance = (
            5 * factor * totals.std() + row.trips / sample_size * totals.abs().max()
        )
        assert abs(row.est_revenue - totals.sum()) <= tolerance
