"""Tests for return models against brute-force solutions and held-out accuracy thresholds."""

import numpy as np
import pytest

from factorloom.models import linear
from factorloom.models.training import MAX_ITERATIONS
from factorloom.operators.splits import YearSplit
from factorloom.plans.forecasting import jobs
from factorloom.roles import FACTORS, TARGETS
from factorloom.sources.storage import load_table
from factorloom.sources.tables import read_table
from tests.helpers import (
    add_file,
    deciles,
    mask_non_finite,
    load,
    count_records_read,
    ridge_by_least_squares,
    standardise,
    to_pandas,
)

FACTORS = list(FACTORS)


def three_sigma(values):
    return values.mean() - 3 * values.std(), values.mean() + 3 * values.std()


def assert_forecasts_cover(forecasts, data_dir, first_year, last_year):
    panel = load(data_dir, "factor_panel")
    expected = panel[
        panel.trade_date.dt.year.between(first_year, last_year)
    ].sort_values("row_id")
    forecasts = forecasts.sort_values("row_id")
    np.testing.assert_array_equal(forecasts.row_id, expected.row_id)
    np.testing.assert_array_equal(forecasts.y_true, mask_non_finite(expected.ret_1m))
    assert np.isfinite(forecasts.y_pred).all()


def test_ridge_per_horizon_matches_least_squares(spark, data_dir):
    actual = to_pandas(jobs.multi_horizon_ridge_fit(spark, data_dir)).set_index(
        ["target", "term"]
    )
    train = load(data_dir, "factor_panel").query("trade_date < '2018'")
    features = standardise(train[FACTORS], bounds=three_sigma)
    for target in TARGETS:
        has_target = np.isfinite(train[target])
        terms = actual.loc[target].loc[[*FACTORS, "intercept"]]
        expected = ridge_by_least_squares(
            features[has_target], train[target][has_target], 0.1
        )
        np.testing.assert_allclose(terms.coefficient, expected, atol=1e-10)
        assert set(terms.n_rows) == {has_target.sum()}


def test_elastic_net_satisfies_optimality_conditions(spark, data_dir):
    actual = to_pandas(jobs.elastic_net_factor_selection(spark, data_dir)).set_index(
        "term"
    )
    train = load(data_dir, "factor_panel").query("trade_date < '2018'")
    train = train[np.isfinite(train.ret_1m)]
    features = standardise(train[FACTORS], bounds=deciles)
    weights = actual.coefficient[FACTORS].to_numpy()
    residuals = (
        train.ret_1m.to_numpy() - features @ weights - actual.coefficient["intercept"]
    )
    negative_gradient = features.T @ residuals / len(train) - 0.002 * weights
    selected = weights != 0
    assert 0 < selected.sum() < len(FACTORS)
    assert residuals.mean() == pytest.approx(0, abs=1e-12)
    np.testing.assert_allclose(
        negative_gradient[selected], 0.002 * np.sign(weights[selected]), atol=1e-10
    )
    assert (np.abs(negative_gradient[~selected]) <= 0.002).all()
    objective = (
        (residuals**2).mean() / 2
        + 0.002 * np.abs(weights).sum()
        + 0.001 * (weights**2).sum()
    )
    np.testing.assert_allclose(actual.objective, objective, rtol=1e-10)


def test_tuned_forecaster_predicts_held_out_years_and_saves_scores(
    spark, sample_dir, tmp_path
):
    forecasts = to_pandas(
        jobs.factor_model_train_and_forecast(spark, sample_dir, output_dir=tmp_path)
    )
    assert_forecasts_cover(forecasts, sample_dir, 2018, 2021)
    test = forecasts.query("split == 'test'")
    valid = forecasts.query("split == 'valid'").dropna()
    assert test.y_pred.corr(test.y_true) >= 0.2

    trials = to_pandas(load_table(spark, tmp_path, "penalty_scores"))
    msfe = (valid.y_true - valid.y_pred).groupby(valid.trade_date).var(ddof=0).mean()
    assert len(trials) >= 3
    assert trials[trials.chosen].msfe.item() == trials.msfe.min() == pytest.approx(msfe)
    scores = to_pandas(load_table(spark, tmp_path, "scores")).set_index("split")
    assert set(scores.index) == {"valid", "test"}
    assert scores.msfe["valid"] == pytest.approx(msfe)


def test_forecaster_has_no_leakage_from_test_targets_or_other_horizons(
    spark, awkward_dir, tmp_path
):
    panel = load(awkward_dir, "factor_panel").assign(ret_3m=1.0)
    panel.loc[panel.trade_date >= "2020", "ret_1m"] = 9.0
    add_file(tmp_path, "factor_panel", panel)
    before, after = (
        to_pandas(jobs.factor_model_train_and_forecast(spark, input_dir)).sort_values(
            "row_id"
        )
        for input_dir in (awkward_dir, tmp_path)
    )
    assert_forecasts_cover(before, awkward_dir, 2018, 2021)
    np.testing.assert_allclose(after.y_pred, before.y_pred, atol=1e-12)


def test_walk_forward_resumes_without_refitting_completed_years(
    spark, sample_dir, tmp_path, monkeypatch
):
    original_tune = linear.tune_rolling_forecasters
    original_save = jobs.save_model
    attempted_years = []

    def tune_spy(panel, fold, years, *args):
        attempted_years.extend(years)
        return original_tune(panel, fold, years, *args)

    def fail_first_2021_save(session, model, output_dir, name):
        if name == "2021" and attempted_years.count(2021) == 1:
            raise InterruptedError
        original_save(session, model, output_dir, name)

    monkeypatch.setattr(linear, "tune_rolling_forecasters", tune_spy)
    monkeypatch.setattr(jobs, "save_model", fail_first_2021_save)
    with pytest.raises(InterruptedError):
        jobs.walk_forward_refit(spark, sample_dir, output_dir=tmp_path)
    forecasts = to_pandas(
        jobs.walk_forward_refit(spark, sample_dir, output_dir=tmp_path)
    )
    assert sorted(attempted_years) == [2018, 2019, 2020, 2021, 2021, 2022]
    assert_forecasts_cover(forecasts, sample_dir, 2018, 2022)
    assert (forecasts.test_year == forecasts.trade_date.dt.year).all()
    assert forecasts.y_pred.corr(forecasts.y_true) >= 0.2


def test_batched_tuning_matches_per_fold_tuning(spark, data_dir):
    panel = read_table(spark, data_dir, "factor_panel")
    folds = [YearSplit(year, 3) for year in (2016, 2020, 2021)]
    batched = linear.tune_rolling_forecasters(
        panel, folds[0], [2016, 2020, 2021], FACTORS, "ret_1m", "trade_date"
    )
    for fold in folds:
        train, valid = (
            panel.where(fold.contains("trade_date", split))
            for split in ("train", "valid")
        )
        per_fold = linear.tune_ridge_forecaster(
            train, valid, FACTORS, "ret_1m", "trade_date"
        )
        if per_fold is None:
            assert batched[fold.test_start_year] is None
            continue
        assert batched[fold.test_start_year].validation_msfe == pytest.approx(
            per_fold.validation_msfe
        )
        actual, expected = (
            to_pandas(x.model.transform(panel)).y_pred
            for x in (batched[fold.test_start_year], per_fold)
        )
        np.testing.assert_allclose(actual, expected, atol=1e-9)


def test_walk_forward_folds_share_scans(spark, sample_dir, large_table_plans):
    records_read = count_records_read(
        spark, lambda: jobs.walk_forward_refit(spark, sample_dir).collect()
    )
    assert 1 < records_read / len(load(sample_dir, "factor_panel")) < 10


def test_svm_converges_before_max_iterations(spark, sample_dir, monkeypatch):
    fitted_models = []
    monkeypatch.setattr(
        jobs,
        "publish_model",
        lambda _, model, *__: fitted_models.append(model) or model,
    )
    jobs.svm_outperformer_classifier(spark, sample_dir)
    assert fitted_models[0].stages[-1].summary().totalIterations < MAX_ITERATIONS


def test_fold_without_training_rows_predicts_null(spark, awkward_dir, tmp_path):
    add_file(
        tmp_path,
        "factor_panel",
        load(awkward_dir, "factor_panel").query("trade_date >= '2018'"),
    )
    forecasts = to_pandas(
        jobs.walk_forward_refit(spark, tmp_path, first_year=2020, last_year=2021)
    )
    assert set(forecasts.test_year) == {2020, 2021}
    assert (forecasts.y_pred.isna() == (forecasts.test_year == 2020)).all()


def test_svm_classifies_outperformers(spark, data_dir, sample_dir):
    actual = to_pandas(jobs.svm_outperformer_classifier(spark, data_dir)).sort_values(
        "row_id"
    )
    panel = load(data_dir, "factor_panel").sort_values("row_id")
    test = panel[
        panel.trade_date.dt.year.isin([2020, 2021]) & np.isfinite(panel.ret_1m)
    ]
    np.testing.assert_array_equal(actual.row_id, test.row_id)
    medians = test.groupby("trade_date").ret_1m.transform("median")
    np.testing.assert_array_equal(actual.outperformed, test.ret_1m > medians)
    np.testing.assert_array_equal(actual.prediction, actual.margin > 0)
    assert np.isfinite(actual.margin).all()
    if data_dir == sample_dir:
        assert (actual.prediction == actual.outperformed).mean() >= 0.57


def test_forest_predicts_held_out_years(spark, data_dir, sample_dir, tmp_path):
    forecasts = to_pandas(
        jobs.forest_return_forecast(spark, data_dir, output_dir=tmp_path)
    )
    assert_forecasts_cover(forecasts, data_dir, 2020, 2021)
    targets = mask_non_finite(
        load(data_dir, "factor_panel").query("trade_date < '2018'").ret_1m
    )
    assert forecasts.y_pred.between(targets.min(), targets.max()).all()
    importances = to_pandas(load_table(spark, tmp_path, "importances"))
    assert sorted(importances.factor) == sorted(FACTORS)
    assert (importances.importance >= 0).all()
    assert importances.importance.sum() == pytest.approx(1)
    if data_dir == sample_dir:
        assert forecasts.y_pred.corr(forecasts.y_true) >= 0.2


def test_forest_is_invariant_to_row_order_file_layout_and_non_training_data(
    spark, sample_dir, tmp_path
):
    panel = (
        load(sample_dir, "factor_panel")
        .sample(frac=1, random_state=0)
        .assign(ret_3m=1.0, instrument="X")
    )
    panel.loc[panel.trade_date >= "2018", "ret_1m"] = 9.0
    for file_index in range(3):
        add_file(tmp_path, "factor_panel", panel[file_index::3])
    before, after = (
        to_pandas(jobs.forest_return_forecast(spark, input_dir, trees=5)).sort_values(
            "row_id"
        )
        for input_dir in (sample_dir, tmp_path)
    )
    np.testing.assert_allclose(after.y_pred, before.y_pred, atol=1e-12)


def test_linear_fits_are_empty_without_training_rows(spark, awkward_dir):
    assert jobs.multi_horizon_ridge_fit(
        spark, awkward_dir, test_start_year=1990
    ).isEmpty()
    assert jobs.elastic_net_factor_selection(
        spark, awkward_dir, test_start_year=1990
    ).isEmpty()
