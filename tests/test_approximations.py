"""Tests that sketch-based jobs stay within their documented error bounds."""

import numpy as np
import pytest

from factorloom.operators.quantiles import approximate_quantiles
from factorloom.plans.evaluation.jobs import forecast_error_profile_approx
from factorloom.plans.outliers.jobs import bounds_mad_approx, bounds_percentile_approx
from factorloom.roles import FACTORS
from tests.helpers import mask_non_finite, load, to_pandas


def assert_near_in_rank(values, estimate, probability, rank_error, equal_within=0.0):
    assert values.min() - equal_within <= estimate <= values.max() + equal_within
    assert (values < estimate - equal_within).sum() <= (probability + rank_error) * len(
        values
    ) + 1
    assert (values <= estimate + equal_within).sum() >= (
        probability - rank_error
    ) * len(values) - 1


def test_approximate_percentile_bounds(spark, data_dir):
    panel = load(data_dir, "factor_panel")
    bounds = bounds_percentile_approx(spark, data_dir).collect()
    assert sorted(row.factor for row in bounds) == sorted(FACTORS)
    for row in bounds:
        values = mask_non_finite(panel[row.factor]).dropna()
        assert row.n_values == len(values)
        if values.empty:
            assert (row.lower_bound, row.upper_bound) == (None, None)
        else:
            assert_near_in_rank(values, row.lower_bound, 0.1, 0.001)
            assert_near_in_rank(values, row.upper_bound, 0.9, 0.001)


def test_approximate_mad_bounds_per_industry(spark, data_dir):
    long_panel = (
        load(data_dir, "factor_panel")
        .fillna({"industry": "unknown"})
        .melt("industry", FACTORS, "factor")
    )
    groups = (
        long_panel[np.isfinite(long_panel.value)].groupby(["industry", "factor"]).value
    )
    bounds = bounds_mad_approx(spark, data_dir).collect()
    assert sorted((row.industry, row.factor) for row in bounds) == sorted(groups.groups)
    for row in bounds:
        values = groups.get_group((row.industry, row.factor))
        assert row.n_values == len(values)
        assert_near_in_rank(values, row.centre, 0.5, 0.001)
        assert_near_in_rank((values - row.centre).abs(), row.mad, 0.5, 0.001)
        assert (row.lower_bound, row.upper_bound) == (
            row.centre - 5 * row.mad,
            row.centre + 5 * row.mad,
        )


def test_approximate_forecast_error_profile(spark, data_dir):
    forecasts = load(data_dir, "forecasts")
    forecasts = forecasts[
        forecasts.trade_date.notna()
        & np.isfinite(forecasts.y_true)
        & np.isfinite(forecasts.y_pred)
    ]
    residuals = forecasts.y_true - forecasts.y_pred
    bias = residuals.groupby([forecasts.model_id, forecasts.trade_date]).transform(
        "mean"
    )
    forecasts = forecasts.assign(error=(residuals - bias).abs())
    groups = forecasts.groupby(["model_id", forecasts.trade_date.dt.year])
    profile = to_pandas(forecast_error_profile_approx(spark, data_dir)).set_index(
        ["model_id", "trade_year"]
    )
    assert len(profile) == len(groups)
    for key, group in groups:
        actual = profile.loc[key]
        assert actual.n_rows == len(group)
        assert actual.n_instruments == pytest.approx(
            group.instrument.nunique(), rel=0.05, abs=2
        )
        for percentile in (50, 90, 99):
            assert_near_in_rank(
                group.error,
                actual[f"error_p{percentile}"],
                percentile / 100,
                0.002,
                equal_within=1e-8,
            )


def test_rank_error_holds_when_many_sketches_are_merged(spark):
    df = spark.range(0, 400_000, 1, 64).selectExpr("double(id * 7919 % 400000) AS x")
    (row,) = approximate_quantiles(
        df, ["x"], [0.1, 0.5, 0.9], rank_error=0.001
    ).collect()
    for probability, estimate in zip([0.1, 0.5, 0.9], row.quantiles, strict=True):
        assert_near_in_rank(np.arange(400_000), estimate, probability, 0.001)
