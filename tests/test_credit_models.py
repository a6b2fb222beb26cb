"""Tests for credit models against brute-force references and holdout accuracy thresholds."""

import numpy as np
import pytest

from factorloom.plans.credit import jobs
from factorloom.sources.storage import load_model, load_table
from factorloom.sources.tables import read_table
from tests.helpers import add_file, auc, mask_non_finite, load, standardise, to_pandas

NUMERIC_FEATURES = list(jobs.NUMERIC_FEATURES)


def load_training_loans(data_dir):
    return load(data_dir, "loan_applications").query(
        "applied_on < '2020' and defaulted in (0, 1)"
    )


def expected_split(loans):
    return np.select(
        [loans.applied_on < "2020", loans.applied_on < "2022"], ["train", "test"], "new"
    )


def test_scorecard_scores_every_application(spark, data_dir, sample_dir, tmp_path):
    loans = load(data_dir, "loan_applications")
    scores = loans.merge(
        to_pandas(jobs.credit_scorecard(spark, data_dir, output_dir=tmp_path)),
        validate="1:1",
    )
    np.testing.assert_array_equal(scores.split, expected_split(loans))
    assert scores.p_default.between(0, 1, inclusive="neither").all()
    np.testing.assert_allclose(
        scores.points,
        600 + 20 * np.log2((1 - scores.p_default) / scores.p_default / 50),
    )

    labelled = dict(
        list(scores.query("defaulted in (0, 1) and split != 'new'").groupby("split"))
    )
    assert labelled["train"].p_default.mean() == pytest.approx(
        labelled["train"].defaulted.mean(), abs=0.001
    )
    reported_auc = {
        row.split: row.auc
        for row in load_table(spark, tmp_path, "performance").collect()
    }
    assert reported_auc == pytest.approx(
        {split: auc(rows.defaulted, rows.p_default) for split, rows in labelled.items()}
    )
    if data_dir == sample_dir:
        assert reported_auc["test"] >= 0.70

    scorecard = to_pandas(load_table(spark, tmp_path, "card")).query(
        "kind != 'constant'"
    )
    assert scorecard.query("kind == 'numeric'").groupby("feature").size().max() <= 11
    assert set(
        (scorecard.n_good + scorecard.n_bad).groupby(scorecard.feature).sum()
    ) == {len(labelled["train"])}


def fit_logistic_regression(train, penalty):
    """Fit with Newton's method and return the weights and a function that computes per-loan log loss."""

    def build_design_matrix(loans):
        return np.c_[
            standardise(loans[NUMERIC_FEATURES], train[NUMERIC_FEATURES]),
            np.ones(len(loans)),
        ]

    features = build_design_matrix(train)
    labels = train.defaulted.to_numpy()
    penalty_matrix, weights = np.diag(
        [2 * penalty] * len(NUMERIC_FEATURES) + [0]
    ), np.zeros(features.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-features @ weights))
        hessian = (features.T * p * (1 - p)) @ features / len(train) + penalty_matrix
        weights -= np.linalg.solve(
            hessian, features.T @ (p - labels) / len(train) + penalty_matrix @ weights
        )
    return weights, lambda loans: np.logaddexp(
        0, (1 - 2 * loans.defaulted) * (build_design_matrix(loans) @ weights)
    )


def test_cross_validation_matches_per_fold_fits(spark, data_dir, tmp_path):
    actual = to_pandas(
        jobs.default_model_cross_validation(spark, data_dir, output_dir=tmp_path)
    )
    loans = load_training_loans(data_dir)
    assert len(actual) == 3 * (loans.user_id % 5).nunique()
    for row in actual.itertuples():
        held_out = loans.user_id % 5 == row.fold
        losses = fit_logistic_regression(loans[~held_out], row.penalty)[1](
            loans[held_out]
        )
        assert (row.n_loans, row.log_loss) == pytest.approx(
            (len(losses), losses.mean()), rel=1e-6
        )
    cv_losses = (actual.log_loss * actual.n_loans).groupby(actual.penalty).sum() / len(
        loans
    )
    np.testing.assert_allclose(actual.cv_loss, cv_losses[actual.penalty])
    np.testing.assert_array_equal(actual.chosen, actual.penalty == cv_losses.idxmin())

    predictions_df = load_model(spark, tmp_path, "model").transform(
        read_table(spark, data_dir, "loan_applications")
    )
    scored = loans[["loan_id"]].merge(to_pandas(predictions_df))
    expected = np.exp(-fit_logistic_regression(loans, cv_losses.idxmin())[1](loans))
    np.testing.assert_allclose(
        np.abs(1 - scored.defaulted - scored.probability), expected, atol=1e-6
    )


@pytest.mark.parametrize(
    "job",
    [
        jobs.credit_scorecard,
        jobs.boosted_trees_default_risk,
        jobs.neural_net_default_risk,
    ],
)
def test_models_handle_high_cardinality_and_unseen_categories(
    spark, sample_dir, tmp_path, job
):
    loans = load(sample_dir, "loan_applications")
    category = np.arange(len(loans)) % 200
    loans = loans.assign(
        purpose=category.astype(str), defaulted=(category % 3 == 0).astype(int)
    )
    loans.loc[loans.applied_on >= "2022", "purpose"] = "unseen"
    add_file(tmp_path, "loan_applications", loans)
    scores = loans.merge(to_pandas(job(spark, tmp_path)))
    test = scores.query("split == 'test'")
    assert auc(test.defaulted, test.p_default) > 0.95
    assert scores.query("purpose == 'unseen'").p_default.between(0, 1).all()


def test_logistic_fit_matches_newtons_method(spark, data_dir):
    actual = (
        to_pandas(jobs.default_logistic_fit(spark, data_dir))
        .set_index("term")
        .loc[[*NUMERIC_FEATURES, "intercept"]]
    )
    train = load_training_loans(data_dir)
    weights, loss_fn = fit_logistic_regression(train, 0.005)
    min_objective = loss_fn(train).mean() + 0.005 * weights[:-1] @ weights[:-1]
    np.testing.assert_allclose(actual.coefficient, weights, atol=1e-3)
    np.testing.assert_allclose(actual.objective, min_objective, rtol=1e-9)


def test_single_class_training_data(spark, tiny_dir, tmp_path):
    add_file(
        tmp_path,
        "loan_applications",
        load(tiny_dir, "loan_applications").assign(defaulted=0),
    )
    assert jobs.default_logistic_fit(spark, tmp_path).isEmpty()
    assert jobs.default_model_cross_validation(spark, tmp_path).isEmpty()
    (root,) = jobs.default_decision_rules(spark, tmp_path).collect()
    assert (root.conditions, root.n_defaults) == ("", 0)
    with pytest.raises(ValueError, match="both repaid and defaulted"):
        jobs.credit_scorecard(spark, tmp_path)


def test_rule_conditions_partition_loans_and_match_reported_counts(
    spark, data_dir, sample_dir
):
    rules = to_pandas(jobs.default_decision_rules(spark, data_dir))
    train = load_training_loans(data_dir)
    features = mask_non_finite(train[NUMERIC_FEATURES].astype(float)).fillna(-1)
    rule_masks = np.array(
        [features.eval(conditions) for conditions in rules.conditions]
    )
    assert (rule_masks.sum(axis=0) == 1).all()
    assert rules.conditions.str.count(" and ").max() <= 3
    np.testing.assert_array_equal(rules.n_loans, rule_masks.sum(axis=1))
    np.testing.assert_array_equal(rules.n_defaults, rule_masks @ train.defaulted)
    np.testing.assert_allclose(rules.default_rate, rules.n_defaults / rules.n_loans)
    if data_dir == sample_dir:
        assert auc(train.defaulted, rules.default_rate @ rule_masks) >= 0.70


@pytest.mark.parametrize(
    ("job", "least_auc"),
    [(jobs.boosted_trees_default_risk, 0.70), (jobs.neural_net_default_risk, 0.68)],
)
def test_out_of_time_default_probabilities(spark, data_dir, sample_dir, job, least_auc):
    actual = to_pandas(job(spark, data_dir)).sort_values("loan_id")
    holdout = (
        load(data_dir, "loan_applications")
        .query("applied_on >= '2020'")
        .sort_values("loan_id")
    )
    np.testing.assert_array_equal(actual.loan_id, holdout.loan_id)
    np.testing.assert_array_equal(actual.split, expected_split(holdout))
    np.testing.assert_array_equal(actual.defaulted, holdout.defaulted)
    assert actual.p_default.between(0, 1).all()
    if data_dir == sample_dir:
        test = actual.query("split == 'test' and defaulted in (0, 1)")
        assert auc(test.defaulted, test.p_default) >= least_auc
        assert test.p_default.mean() == pytest.approx(test.defaulted.mean(), abs=0.08)
