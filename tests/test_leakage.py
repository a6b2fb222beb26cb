"""Tests that data from the holdout period does not leak into model training."""

import numpy as np
import pandas as pd
import pytest

from factorloom.models.text_classifiers import KINDS, classify_with_models
from factorloom.plans.catalog import all_jobs
from factorloom.plans.credit.jobs import NUMERIC_FEATURES
from factorloom.roles import FACTORS
from factorloom.sources.storage import load_model
from factorloom.sources.tables import read_table
from tests.helpers import add_file, load, collect_rows, to_pandas

JOBS = all_jobs()


def assert_same_predictions(before_df, after_df, join_key, column):
    merged = to_pandas(before_df).merge(to_pandas(after_df), on=join_key, how="left")
    assert merged[f"{column}_x"].nunique() > 1
    np.testing.assert_allclose(merged[f"{column}_y"], merged[f"{column}_x"], atol=1e-6)


@pytest.mark.parametrize(
    ("name", "options"),
    [
        ("credit_scorecard", {}),
        ("boosted_trees_default_risk", {"trees": 4}),
        ("neural_net_default_risk", {"iterations": (4, 8)}),
    ],
)
def test_holdout_loans_do_not_leak_into_default_risk_models(
    spark, sample_dir, tmp_path, name, options
):
    loans = load(sample_dir, "loan_applications")
    is_holdout = loans.applied_on >= "2020"
    loans.loc[is_holdout, "defaulted"] = 1 - loans.defaulted
    outliers = loans[is_holdout].assign(
        loan_id=loans.loan_id + 10**9,
        purpose="new",
        **dict.fromkeys(NUMERIC_FEATURES, 10**6),
    )
    add_file(tmp_path, "loan_applications", pd.concat([loans, outliers]))
    before_df, after_df = (
        JOBS[name](spark, data_dir, **options) for data_dir in (sample_dir, tmp_path)
    )
    assert_same_predictions(before_df, after_df, "loan_id", "p_default")


@pytest.mark.parametrize(
    ("name", "column"),
    [("svm_outperformer_classifier", "margin"), ("walk_forward_refit", "y_pred")],
)
def test_holdout_panel_rows_do_not_leak_into_return_models(
    spark, sample_dir, tmp_path, name, column
):
    panel = load(sample_dir, "factor_panel")
    is_holdout = panel.trade_date >= "2020"
    panel.loc[is_holdout, "ret_1m"] *= -9
    outliers = panel[is_holdout].assign(
        row_id=panel.row_id + 10**9, **dict.fromkeys(FACTORS, 1e12)
    )
    add_file(tmp_path, "factor_panel", pd.concat([panel, outliers]))
    before_df, after_df = (
        JOBS[name](spark, data_dir) for data_dir in (sample_dir, tmp_path)
    )
    unaffected_df = (
        before_df.where("test_year <= 2020")
        if "test_year" in before_df.columns
        else before_df
    )
    assert_same_predictions(unaffected_df, after_df, "row_id", column)


def test_holdout_sentences_do_not_leak_into_sentiment_models(spark, tiny_dir, tmp_path):
    news = load(tiny_dir, "news_sentences")
    holdout = news.assign(
        sentence_id=news.sentence_id + 10**9,
        published_at=pd.Timestamp("2020-01-01"),
        label=0,
    )
    add_file(
        tmp_path,
        "news_sentences",
        pd.concat([news[news.published_at < "2020"], holdout]),
    )

    def train_and_predict(data_dir, output_dir):
        JOBS["sentiment_model_comparison"](spark, data_dir, output_dir=output_dir)
        models = {
            kind: load_model(spark, output_dir / "models", kind) for kind in KINDS
        }
        return collect_rows(
            classify_with_models(models, read_table(spark, tiny_dir, "news_sentences"))
        )

    assert train_and_predict(tiny_dir, tmp_path / "before") == train_and_predict(
        tmp_path, tmp_path / "after"
    )
