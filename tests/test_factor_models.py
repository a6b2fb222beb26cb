"""Tests for factor premia, PCA and hierarchical stock clustering against brute-force references."""

import numpy as np
import pandas as pd
import pytest

from factorloom.plans.factors import jobs
from factorloom.roles import FACTORS
from factorloom.sources.storage import load_model, load_table
from tests.helpers import (
    add_file,
    deciles,
    mask_non_finite,
    load,
    ridge_by_least_squares,
    standardise,
    to_pandas,
)

FACTORS = list(FACTORS)


def compute_eigenpairs(features, n_components):
    _, singular_values, vectors = np.linalg.svd(
        features - features.mean(axis=0), full_matrices=False
    )
    signs = np.sign(vectors[np.arange(len(vectors)), np.abs(vectors).argmax(axis=1)])
    return (
        singular_values**2 / (len(features) - 1),
        (vectors * signs[:, None])[:n_components],
    )


def load_cross_sections(data_dir):
    panel = load(data_dir, "factor_panel").sort_values("row_id")
    panel = panel.drop_duplicates(["trade_date", "instrument"], keep="last")
    return panel[np.isfinite(panel.ret_1m)].groupby("trade_date")


def compute_premia_by_date(data_dir):
    return {
        trade_date: (
            len(rows),
            ridge_by_least_squares(standardise(rows[FACTORS]), rows.ret_1m, 0.1)[:-1],
        )
        for trade_date, rows in load_cross_sections(data_dir)
    }


def test_premia_match_per_date_ridge_fits(spark, data_dir, either_plan):
    premia = to_pandas(jobs.cross_section_factor_premia(spark, data_dir)).set_index(
        ["trade_date", "factor"]
    )
    expected = compute_premia_by_date(data_dir)
    assert len(premia) == len(expected) * len(FACTORS)
    for trade_date, (n_rows, coefficients) in expected.items():
        actual = premia.loc[trade_date].loc[FACTORS]
        np.testing.assert_allclose(actual.premium, coefficients, atol=1e-10)
        assert set(actual.n_rows) == {n_rows}


def test_mean_premia_significance(spark, data_dir):
    actual = (
        to_pandas(jobs.factor_premia_significance(spark, data_dir))
        .set_index("factor")
        .loc[FACTORS]
    )
    premia = pd.DataFrame(
        [coefficients for _, coefficients in compute_premia_by_date(data_dir).values()]
    )
    premia = premia.where(
        np.array(
            [
                mask_non_finite(rows[FACTORS]).nunique() > 1
                for _, rows in load_cross_sections(data_dir)
            ]
        )
    )
    np.testing.assert_array_equal(actual.n_dates, premia.count())
    np.testing.assert_allclose(actual.mean_premium, premia.mean(), atol=1e-12)
    np.testing.assert_allclose(
        actual.t_statistic, premia.mean() / premia.sem().where(premia.sem() > 1e-12)
    )


def test_pca_components_match_svd(spark, data_dir):
    actual = to_pandas(jobs.factor_pca_components(spark, data_dir))
    eigenvalues, eigenvectors = compute_eigenpairs(
        standardise(load(data_dir, "factor_panel")[FACTORS], bounds=deciles), 6
    )
    loadings = actual.pivot(index="component", columns="factor", values="loading")[
        FACTORS
    ]
    np.testing.assert_allclose(loadings, eigenvectors, atol=1e-10)
    per_component = actual.groupby("component").first()
    np.testing.assert_allclose(per_component.eigenvalue, eigenvalues[:6], atol=1e-10)
    np.testing.assert_allclose(
        per_component.explained_share, eigenvalues[:6] / eigenvalues.sum(), atol=1e-10
    )


def test_pca_fits_on_training_years_and_projects_all_rows(spark, data_dir, tmp_path):
    scores = to_pandas(
        jobs.factor_pca_scores(spark, data_dir, output_dir=tmp_path)
    ).set_index("row_id")
    panel = load(data_dir, "factor_panel")
    train = panel[panel.trade_date < "2018"][FACTORS]
    _, eigenvectors = compute_eigenpairs(standardise(train, bounds=deciles), 3)
    expected = standardise(panel[FACTORS], train, deciles) @ eigenvectors.T
    np.testing.assert_allclose(scores.loc[panel.row_id], expected, atol=1e-8)

    input_df = spark.createDataFrame(panel[FACTORS].head(5))
    projected_df = (
        load_model(spark, tmp_path, "projection")
        .transform(input_df)
        .select("pc1", "pc2", "pc3")
    )
    np.testing.assert_allclose(to_pandas(projected_df), expected[:5], atol=1e-8)


def test_constant_factors_have_no_components(spark, tiny_dir, tmp_path):
    add_file(
        tmp_path,
        "factor_panel",
        load(tiny_dir, "factor_panel").assign(**dict.fromkeys(FACTORS, 0.1)),
    )
    assert jobs.factor_pca_components(spark, tmp_path).isEmpty()
    assert (
        to_pandas(jobs.factor_pca_scores(spark, tmp_path))[["pc1", "pc2", "pc3"]]
        .isna()
        .all(axis=None)
    )


def test_hierarchy_contains_each_stock_once_in_nested_clusters(
    spark, awkward_dir, tmp_path
):
    stocks = to_pandas(
        jobs.instrument_cluster_hierarchy(spark, awkward_dir, output_dir=tmp_path)
    )
    tree = to_pandas(load_table(spark, tmp_path, "tree"))
    assert sorted(stocks.instrument) == sorted(
        load(awkward_dir, "factor_panel").instrument.unique()
    )
    assert len(tree) == 2 * stocks.cluster_id.nunique() - 1
    for node in tree.itertuples():
        assert stocks.path.str.startswith(node.path).sum() == node.n_instruments


def test_hierarchy_recovers_synthetic_clusters_and_subclusters(
    spark, tiny_dir, tmp_path
):
    rng = np.random.default_rng(0)
    panel = load(tiny_dir, "factor_panel").head(24 * 20).copy()
    stock_ids = np.arange(len(panel)) % 24
    panel["instrument"] = [
        f"{stock_id % 2}{stock_id // 2 % 2}-{stock_id}" for stock_id in stock_ids
    ]
    panel["trade_date"] = pd.date_range("2020-01-31", periods=20, freq="ME").repeat(24)
    panel[FACTORS] = rng.normal(0, 0.1, (len(panel), len(FACTORS)))
    panel[FACTORS[:12]] += (stock_ids % 2)[:, None]
    panel[FACTORS[12:]] += (stock_ids // 2 % 2)[:, None]
    add_file(tmp_path, "factor_panel", panel)
    stocks = to_pandas(jobs.instrument_cluster_hierarchy(spark, tmp_path, leaves=8))
    for depth in (1, 2):
        pairs = set(
            zip(stocks.instrument.str[:depth], stocks.path.str[:depth], strict=True)
        )
        assert len(pairs) == len({path for _, path in pairs}) == 2**depth


def test_root_split_separates_opposite_trends_with_equal_mean_and_variance(
    spark, tmp_path
):
    sample_noise = np.random.default_rng(0).normal
    trade_dates = pd.date_range("2018-01-31", periods=36, freq="ME").date
    rows = [
        {
            "row_id": 36 * stock_id + month,
            "trade_date": trade_date,
            "instrument": f"{stock_id % 2}-{stock_id}",
        }
        | {
            factor: (-1) ** stock_id * (month - 17.5) + sample_noise()
            for factor in FACTORS
        }
        for stock_id in range(40)
        for month, trade_date in enumerate(trade_dates)
        if stock_id > 3 or month > 6
    ]
    add_file(tmp_path, "factor_panel", rows)
    stocks = to_pandas(jobs.instrument_cluster_hierarchy(spark, tmp_path))
    assert (
        len(set(zip(stocks.instrument.str[0], stocks.path.str[0], strict=True)))
        == stocks.path.str[0].nunique()
        == 2
    )


def test_too_many_components_are_rejected(spark, tiny_dir):
    with pytest.raises(ValueError, match="19 components of 18"):
        jobs.factor_pca_components(spark, tiny_dir, components=19)
