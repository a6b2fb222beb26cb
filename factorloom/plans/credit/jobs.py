"""Jobs that measure and predict the default risk of consumer loans.

Models are trained on closed loans with an application date before ``test_start_year``. That year and the
next form the ``test`` split, and later applications are labeled ``new``.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from factorloom.models.categories import (
    category_inputs,
    fit_categories,
    with_categories,
)
from factorloom.models.classifiers import (
    fit_logistic,
    fit_neural_network,
    has_both_outcomes,
    positive_probability,
)
from factorloom.models.cross_validation import cross_validate_logistic
from factorloom.models.preparation import (
    Preparation,
    constant_imputation,
    fit_robust_scaling,
    fit_scaling,
    missing_indicators,
)
from factorloom.models.scorecard import apply_scorecard, fit_scorecard
from factorloom.models.trees import fit_boosted_trees, fit_decision_rules
from factorloom.operators.classification import discrimination_metrics
from factorloom.operators.credit import (
    bin_features,
    gains_table,
    population_stability,
    weight_of_evidence,
)
from factorloom.operators.spending import with_prior_spending
from factorloom.operators.splits import YearSplit
from factorloom.plans.defaults import TEST_START_YEAR
from factorloom.runtime import checkpoint, output_folder
from factorloom.sources.storage import (
    publish_model,
    save_model,
    save_table,
    create_small_dataframe,
)
from factorloom.sources.tables import read_table

NUMERIC_FEATURES = (
    "amount",
    "annual_income",
    "debt_ratio",
    "utilization",
    "late_payments",
    "age",
    "bureau_score",
)
TEXT_FEATURES = ("home_status", "purpose")
OUTCOME = "defaulted"


def credit_scorecard(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    test_start_year: int = TEST_START_YEAR,
) -> DataFrame:
    """Fit a points-based scorecard and score all applications, including open loans.

    Writes ``card``, ``scores`` and a ``performance`` table with train and test AUC and KS.
    """
    loans = read_table(spark, data_dir, "loan_applications")
    output_path = output_folder(spark, output_dir)
    scorecard = fit_scorecard(
        _filter_training_loans(loans, test_start_year),
        NUMERIC_FEATURES,
        TEXT_FEATURES,
        OUTCOME,
    )
    scores = apply_scorecard(loans, save_table(scorecard, output_path, "card"))
    scores = scores.select(
        "loan_id", _split_label(test_start_year), OUTCOME, "p_default", "points"
    )
    scores = save_table(scores, output_path, "scores")
    eval_df = scores.where(_is_closed() & (F.col("split") != "new"))
    save_table(
        discrimination_metrics(eval_df, "p_default", F.col(OUTCOME) == 1, ["split"]),
        output_path,
        "performance",
    )
    return scores.drop(OUTCOME)


def credit_woe_bins(
    spark: SparkSession,
    data_dir: str,
    *,
    test_start_year: int = TEST_START_YEAR,
    bins: int = 5,
) -> DataFrame:
    """Bin the loan features and compute weight of evidence per bin and information value per feature."""
    train = _filter_training_loans(
        read_table(spark, data_dir, "loan_applications"), test_start_year
    )
    binned = bin_features(train, NUMERIC_FEATURES, TEXT_FEATURES, bins)
    return weight_of_evidence(binned, [*NUMERIC_FEATURES, *TEXT_FEATURES], OUTCOME)


def credit_score_auc_ks(
    spark: SparkSession, data_dir: str, *, score: str = "bureau_score"
) -> DataFrame:
    """Compute a score's AUC and KS on closed loans per application year. Higher scores mean lower risk."""
    loans = read_table(spark, data_dir, "loan_applications").where(_is_closed())
    loans_with_year = loans.withColumn("applied_year", F.year("applied_on"))
    metrics = discrimination_metrics(
        loans_with_year, score, F.col(OUTCOME) == 0, ["applied_year"]
    )
    return metrics.withColumnsRenamed({"n_positive": "n_good", "n_negative": "n_bad"})


def credit_gains_table(
    spark: SparkSession, data_dir: str, *, score: str = "bureau_score", bands: int = 10
) -> DataFrame:
    """Build a gains table for choosing a cut-off, with loans rejected and defaults avoided at each score decile."""
    return gains_table(
        read_table(spark, data_dir, "loan_applications").where(_is_closed()),
        score,
        OUTCOME,
        bands,
    )


def credit_population_stability(
    spark: SparkSession,
    data_dir: str,
    *,
    test_start_year: int = TEST_START_YEAR,
    bins: int = 10,
) -> DataFrame:
    """Detect drift by comparing each feature's distribution in each later year with the training period."""
    loans = read_table(spark, data_dir, "loan_applications").withColumn(
        "applied_year", F.year("applied_on")
    )
    return population_stability(
        loans,
        NUMERIC_FEATURES,
        _is_training_period(test_start_year),
        "applied_year",
        bins,
    )


def applicant_spend_features(
    spark: SparkSession, data_dir: str, *, days: int = 180
) -> DataFrame:
    """Compute recency, frequency and spend per application from the applicant's purchases before that date."""
    loans = read_table(spark, data_dir, "loan_applications").select(
        "loan_id", "user_id", "applied_on"
    )
    features = with_prior_spending(
        loans, "applied_on", read_table(spark, data_dir, "purchases"), days
    )
    return features.drop("user_id", "applied_on")


def default_logistic_fit(
    spark: SparkSession,
    data_dir: str,
    *,
    test_start_year: int = TEST_START_YEAR,
    penalty: float = 0.005,
) -> DataFrame:
    """Fit a logistic regression and report each numeric feature's effect on default log-odds per standard deviation."""
    train = _filter_training_loans(
        read_table(spark, data_dir, "loan_applications"), test_start_year
    )
    rows = []
    if has_both_outcomes(train, OUTCOME):
        scaler = fit_scaling(train, NUMERIC_FEATURES)
        linear_model, objective = fit_logistic(train, scaler, OUTCOME, penalty)
        rows = [
            (term, coefficient, objective)
            for term, coefficient in scaler.terms(linear_model)
        ]
    return create_small_dataframe(
        spark, rows, "term string, coefficient double, objective double"
    )


def default_model_cross_validation(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    test_start_year: int = TEST_START_YEAR,
    penalties: Sequence[float] = (0.001, 0.01, 0.1),
    folds: int = 5,
) -> DataFrame:
    """Tune the logistic default model's regularization penalty with k-fold cross-validation grouped by user.

    Returns the log loss per penalty and fold. Writes the ``model`` refitted on all training loans with the best penalty.
    """
    train = _filter_training_loans(
        read_table(spark, data_dir, "loan_applications"), test_start_year
    )
    cv_result = cross_validate_logistic(
        train, NUMERIC_FEATURES, OUTCOME, "user_id", folds, penalties
    )
    if cv_result.model:
        save_model(spark, cv_result.model, output_folder(spark, output_dir), "model")
    rows = [
        (*trial, cv_result.losses[trial.penalty], trial.penalty == cv_result.penalty)
        for trial in cv_result.trials
    ]
    schema = "penalty double, fold int, n_loans bigint, log_loss double, cv_loss double, chosen boolean"
    return create_small_dataframe(spark, rows, schema)


def default_decision_rules(
    spark: SparkSession,
    data_dir: str,
    *,
    test_start_year: int = TEST_START_YEAR,
    depth: int = 4,
) -> DataFrame:
    """Return a shallow decision tree's leaves as rules with their default rates. Missing values are imputed as -1."""
    train = _filter_training_loans(
        read_table(spark, data_dir, "loan_applications"), test_start_year
    )
    return (
        fit_decision_rules(
            train, constant_imputation(NUMERIC_FEATURES, -1), OUTCOME, depth
        )
        .apply(train)
        .groupBy("conditions")
        .agg(
            F.count("*").alias("n_loans"),
            F.sum(OUTCOME).alias("n_defaults"),
            F.avg(OUTCOME).alias("default_rate"),
        )
    )


def boosted_trees_default_risk(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    test_start_year: int = TEST_START_YEAR,
    trees: int = 20,
    depth: int = 3,
    learning_rate: float = 0.4,
) -> DataFrame:
    """Predict the default probability of applications after the training period with gradient-boosted trees.

    Writes the ``model`` and the ``categories`` table of weights that encode its categorical inputs.
    """
    fit_model = partial(
        fit_boosted_trees, trees=trees, depth=depth, learning_rate=learning_rate
    )
    return _predict_defaults(spark, data_dir, output_dir, test_start_year, fit_model)


def neural_net_default_risk(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    test_start_year: int = TEST_START_YEAR,
    hidden_layers: Sequence[int] = (8,),
    iterations: Sequence[int] = (15, 30, 60),
) -> DataFrame:
    """Predict the default probability of applications after the training period with a neural network.

    The last training year is held out to select among the ``iterations`` values. Writes the ``model`` and the
    ``categories`` table of weights that encode its categorical inputs.
    """
    is_holdout = ~_is_training_period(test_start_year - 1)
    fit_model = partial(
        fit_neural_network,
        hidden_layers=hidden_layers,
        iterations=iterations,
        held_out=is_holdout,
    )
    return _predict_defaults(spark, data_dir, output_dir, test_start_year, fit_model)


def _predict_defaults(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    test_start_year: int,
    fit_model: Callable[[DataFrame, Preparation, str], PipelineModel],
) -> DataFrame:
    loans = read_table(spark, data_dir, "loan_applications")
    train = checkpoint(
        _filter_training_loans(loans, test_start_year).drop("loan_id", "user_id")
    )
    output_path = output_folder(spark, output_dir)
    categories = save_table(
        fit_categories(train, TEXT_FEATURES, OUTCOME), output_path, "categories"
    )
    numeric_inputs = fit_robust_scaling(train, NUMERIC_FEATURES) + missing_indicators(
        NUMERIC_FEATURES
    )
    model = fit_model(
        with_categories(train, categories, TEXT_FEATURES),
        numeric_inputs + category_inputs(TEXT_FEATURES),
        OUTCOME,
    )
    scoring_df = with_categories(
        loans.where(~_is_training_period(test_start_year)), categories, TEXT_FEATURES
    )
    return (
        publish_model(spark, model, output_path, "model")
        .transform(scoring_df)
        .select(
            "loan_id",
            _split_label(test_start_year),
            OUTCOME,
            positive_probability().alias("p_default"),
        )
    )


def _filter_training_loans(loans: DataFrame, test_start_year: int) -> DataFrame:
    return loans.where(_is_training_period(test_start_year) & _is_closed())


def _is_closed() -> Column:
    return F.col(OUTCOME).isin(0, 1)


def _is_training_period(test_start_year: int) -> Column:
    return YearSplit(test_start_year, valid_years=None).contains("applied_on", "train")


def _split_label(test_start_year: int) -> Column:
    label = YearSplit(test_start_year, valid_years=None).label("applied_on")
    return F.coalesce(label, F.lit("new")).alias("split")
