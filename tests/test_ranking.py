"""Tests that ranks and running totals match pandas, with and without group slicing."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from factorloom.operators.cross_section import rank_correlations
from factorloom.operators.ranking import (
    with_centred_ranks,
    with_dense_rank,
    with_running_totals,
)
from factorloom.runtime import MAX_GROUP_ROWS
from tests.helpers import configured, to_pandas


@pytest.fixture
def rows():
    """Return skewed data: most rows share one hot key, and about half of each group's values are zero."""
    rng = np.random.default_rng(0)
    values = np.where(rng.random(900) < 0.5, 0, rng.integers(-30, 30, 900))
    groups = rng.choice(np.array(["hot"] * 6 + ["b", "c", None]), 900)
    return pd.DataFrame({"id": np.arange(900), "g": groups, "x": values.astype(float)})


def make_partitioned_dataframe(spark, pandas_df):
    return spark.createDataFrame(pandas_df).repartition(6)


def test_ties_get_average_rank(spark, rows, either_plan):
    value_counts = make_partitioned_dataframe(spark, rows).groupBy("g", "x").count()
    actual = rows.merge(
        to_pandas(with_centred_ranks(value_counts, ["g"], "x", {"r": "count"})),
        how="left",
    )
    groups = rows.groupby("g", dropna=False).x
    np.testing.assert_array_equal(
        actual.r, groups.rank() - (groups.transform("size") + 1) / 2
    )


@pytest.mark.parametrize(
    "limit", ["5", "300", "1000"], ids=["all large", "one large", "all small"]
)
def test_rank_correlations(spark, rows, limit):
    rng = np.random.default_rng(1)
    rows = rows.assign(
        gappy=(rows.x + rng.normal(size=900)).mask(rows.id % 3 == 0),
        flat=1.0,
        y=rows.x + rows.id % 9,
    )
    with configured(spark, {MAX_GROUP_ROWS: limit}):
        actual = rank_correlations(
            make_partitioned_dataframe(spark, rows), ["x", "gappy", "flat"], "y", "g"
        ).collect()
    expected = {
        (group.g.iloc[0], factor): group[[factor, "y"]].corr("spearman").iloc[0, 1]
        for _, group in rows.groupby("g", dropna=False)
        for factor in ("x", "gappy")
    }
    assert {(row.g, row.factor): row.ic for row in actual} == pytest.approx(
        expected, abs=1e-12
    )


def test_running_totals(spark, rows, either_plan):
    totals = with_running_totals(
        make_partitioned_dataframe(spark, rows),
        ["g"],
        [F.desc("x"), "id"],
        {"s": F.col("id")},
    )
    actual = to_pandas(totals).sort_values("id")
    groups = (
        rows.sort_values(["x", "id"], ascending=[False, True])
        .groupby("g", dropna=False)
        .id
    )
    np.testing.assert_array_equal(actual.s, groups.cumsum().sort_index())
    np.testing.assert_array_equal(actual.s_total, groups.transform("sum").sort_index())


def test_dense_ranks_skip_nulls(spark, rows, either_plan):
    rows.loc[::7, "x"] = None
    actual = to_pandas(
        with_dense_rank(make_partitioned_dataframe(spark, rows), ["g"], "x", "r")
    ).sort_values("id")
    np.testing.assert_array_equal(
        actual.r, rows.groupby("g", dropna=False).x.rank("dense", ascending=False)
    )
