"""Tests that exact quantiles match NumPy for both sort-based and histogram-based selection."""

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from factorloom.operators.quantiles import (
    assign_bins,
    cut_points,
    exact_median_deviation,
    exact_quantiles,
    expanding_quantiles,
)
from tests.helpers import INF, NAN, collect_column, make_dataframe, collect_rows

PROBABILITIES = [0, 0.1, 1 / 3, 0.5, 0.95, 1]


def make_distributions():
    rng = np.random.default_rng(0)
    return {
        "heavy tails": rng.standard_cauchy(3000),
        "one narrow level": 1000 + rng.normal(0, 1e-9, 3000),
        "clusters within clusters": 1
        + 10.0 ** -rng.integers(2, 15, 3000) * rng.random(3000),
        "neighbouring doubles": 1 + np.arange(200) * np.finfo(float).eps,
        "mostly zero": np.r_[np.zeros(1000), -np.zeros(1000), rng.normal(size=500)],
        "extremes": np.r_[[5e-324, 1e-323, -5e-324, 1e300, -1e300] * 9],
        "single": np.array([0.1]),
    }


@pytest.fixture
def shapes(spark):
    rows = [
        (name, float(x))
        for name, values in make_distributions().items()
        for x in [*values, NAN, INF, -INF]
    ]
    return make_dataframe(spark, rows, "shape string, x double")


def test_quantiles_match_numpy_on_edge_case_distributions(shapes, either_plan):
    actual = {
        row.shape: row
        for row in exact_quantiles(shapes, ["x"], PROBABILITIES, ["shape"]).collect()
    }
    for name, values in make_distributions().items():
        assert actual[name].n_values == len(values)
        np.testing.assert_allclose(
            actual[name].quantiles,
            np.quantile(values, PROBABILITIES),
            rtol=1e-12,
            atol=1e-320,
        )


def test_cut_points_are_observed_values(shapes, either_plan):
    actual = {
        row.shape: row.quantiles
        for row in cut_points(shapes, ["x"], 7, ["shape"]).collect()
    }
    for name, values in make_distributions().items():
        assert actual[name] == [
            np.sort(values)[-(-len(values) * k // 7) - 1] for k in range(1, 7)
        ]


def test_median_and_mad_match_numpy_on_edge_case_distributions(shapes, either_plan):
    actual = {
        row.shape: (row.centre, row.mad)
        for row in exact_median_deviation(shapes, ["x"], ["shape"]).collect()
    }
    for name, values in make_distributions().items():
        assert actual[name] == (
            np.median(values),
            np.median(np.abs(values - np.median(values))),
        )


@given(
    st.lists(
        st.floats(-1e6, 1e6) | st.sampled_from([0.0, 1.0]), min_size=1, max_size=40
    )
)
def test_bins_are_assigned_by_min_rank(spark, large_table_plans, values):
    df = make_dataframe(spark, list(enumerate(values)), "id int, x double")
    bins = collect_column(
        assign_bins(df, cut_points(df, ["x"], 5), ["x"], 5), "x", "id"
    )
    assert bins == [
        1 + 5 * sum(other < x for other in values) // len(values) for x in values
    ]


def test_empty_input_returns_one_row_per_column(spark):
    assert collect_rows(
        exact_quantiles(make_dataframe(spark, [], "x double"), ["x"], [0.5])
    ) == [("x", 0, [None])]


def test_expanding_quantiles_are_cumulative_and_include_empty_steps(spark, either_plan):
    df = make_dataframe(
        spark,
        [(2, 1.0), (2, 3.0), (4, 8.0), (5, 99.0), (None, 99.0)],
        "step int, x double",
    )
    actual = expanding_quantiles(df, ["x"], [0.5], "step", range(1, 5)).drop("factor")
    assert collect_rows(actual) == [
        (1, 0, [None]),
        (2, 2, [2]),
        (3, 2, [2]),
        (4, 3, [3]),
    ]


def test_out_of_range_probabilities_are_rejected(spark):
    with pytest.raises(ValueError, match="between 0 and 1"):
        exact_quantiles(make_dataframe(spark, [], "x double"), ["x"], [95])
