"""Tests that block-wise moments are accurate regardless of batch size."""

import numpy as np
import pandas as pd
import pytest

from factorloom.operators.covariance import pairwise_correlations, table_moments
from tests.helpers import configured, make_dataframe, collect_rows


@pytest.mark.parametrize("batch_rows", ["7", "10000"])
def test_correlations_are_stable_with_large_offsets_and_outliers_in_incomplete_rows(
    spark, batch_rows
):
    rng = np.random.default_rng(0)
    x = rng.normal(size=200)
    values = pd.DataFrame(
        {"level": 1e7 + x, "noisy": x + rng.normal(size=200), "spiked": x, "flat": 0.1}
    )
    values.loc[::10, ["noisy", "spiked", "flat"]] = [np.nan, 1e13, 5.0]
    with configured(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows}
    ):
        actual = pairwise_correlations(
            spark.createDataFrame(values).coalesce(2), list(values)
        ).collect()
    assert len(actual) == 6
    for row in actual:
        complete_pairs = values[[row.factor_a, row.factor_b]].dropna()
        expected = (
            None
            if complete_pairs.nunique().min() == 1
            else np.corrcoef(complete_pairs.T)[0, 1]
        )
        assert (row.n_rows, row.correlation) == pytest.approx(
            (len(complete_pairs), expected), abs=1e-9
        )


def test_table_moments(spark):
    values = np.random.default_rng(0).normal(size=(50, 3))
    moments = table_moments(
        make_dataframe(spark, values.tolist(), "a double, b double, c double"),
        ["a", "b", "c"],
    )
    assert moments.count == 50
    np.testing.assert_allclose(moments.means, values.mean(axis=0))
    np.testing.assert_allclose(moments.covariance, np.cov(values.T, ddof=0))


def test_empty_tables(spark):
    empty_df = make_dataframe(spark, [], "b double, a double")
    assert table_moments(empty_df, ["a", "b"]) is None
    assert collect_rows(pairwise_correlations(empty_df, ["b", "a"])) == [
        ("a", "b", 0, None)
    ]
