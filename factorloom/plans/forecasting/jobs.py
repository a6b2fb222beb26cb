"""Jobs that train models to forecast stock returns from the panel's factors.

Outlier bounds, imputation values and scaling are always fitted on the training rows only.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorloom.functions.numbers import all_finite, finite_or_null
from factorloom.models import linear
from factorloom.models.classifiers import fit_linear_svm, positive_margin
from factorloom.models.preparation import fit_robust_scaling, fit_scaling
from factorloom.models.trees import feature_importances, fit_random_forest
from factorloom.operators.columnwise import rewrite_columns
from factorloom.operators.metrics import evaluate
from factorloom.operators.outliers import DEFAULT_RULE, OutlierRule
from factorloom.operators.quantiles import exact_quantiles
from factorloom.operators.splits import MAX_TRAIN_YEARS, YearSplit, with_split
from factorloom.plans.defaults import LAST_FOLD_YEAR, TEST_START_YEAR
from factorloom.roles import DEFAULT_TARGET, FACTORS, TARGETS
from factorloom.runtime import checkpoint, output_folder, run_concurrently
from factorloom.sources import files
from factorloom.sources.storage import (
    publish_model,
    save_model,
    save_table,
    create_small_dataframe,
)
from factorloom.sources.tables import read_table

_HISTORY_SCHEMA = (
    "row_id bigint, trade_date date, y_true double, y_pred double, test_year int"
)


def factor_model_train_and_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    test_start_year: int = TEST_START_YEAR,
    target: str = DEFAULT_TARGET,
    penalties: Sequence[float] = linear.PENALTIES,
) -> DataFrame:
    """Train a ridge model, tune its penalty on the validation years, and forecast the validation and test years.

    Saves ``penalty_scores``, the selected ``model``, its ``forecasts`` and their ``scores``.
    """
    split = YearSplit(test_start_year)
    panel = read_table(spark, data_dir, "factor_panel")
    train = _filter_split(panel, split, "train")
    validation = _filter_split(panel, split, "valid")
    tuned = linear.tune_ridge_forecaster(
        train, validation, FACTORS, target, "trade_date", penalties
    )
    if tuned is None:
        raise ValueError("there are no rows to train on")
    output_path = output_folder(spark, output_dir)
    trials = [
        (penalty, msfe, penalty == tuned.penalty)
        for penalty, msfe in tuned.validation_msfe.items()
    ]
    save_table(
        create_small_dataframe(
            spark, trials, "penalty double, msfe double, chosen boolean"
        ),
        output_path,
        "penalty_scores",
    )
    model = publish_model(spark, tuned.model, output_path, "model")
    holdout = with_split(
        panel.where(split.contains("trade_date", "valid", "test")), "trade_date", split
    )
    forecasts = model.transform(holdout).select(
        "row_id",
        "split",
        "trade_date",
        "instrument",
        finite_or_null(target).alias("y_true"),
        "y_pred",
    )
    forecasts = save_table(forecasts, output_path, "forecasts")
    save_table(
        evaluate(
            forecasts, metric="all", date="trade_date", by=["split"], missing="drop"
        ),
        output_path,
        "scores",
    )
    return forecasts


def walk_forward_refit(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    first_year: int = 2018,
    last_year: int = LAST_FOLD_YEAR,
) -> DataFrame:
    """Build an out-of-sample forecast history by refitting the ridge model for each year.

    Saves one model per year under ``models`` and the ``forecasts`` table, partitioned by year. Once both are
    written, a completion marker under ``finished`` makes reruns on the same directory skip that year.
    """
    panel = read_table(spark, data_dir, "factor_panel")
    output_path = output_folder(spark, output_dir)
    completed_years = set(
        files.list_names(spark, files.join_child_path(output_path, "finished"))
    )
    if pending_years := [
        year
        for year in range(first_year, last_year + 1)
        if str(year) not in completed_years
    ]:
        _refit_years(panel, pending_years, output_path)
    saved_forecasts = spark.read.schema(_HISTORY_SCHEMA).parquet(
        files.join_child_path(output_path, "forecasts")
    )
    forecasts = saved_forecasts.where(F.col("test_year").between(first_year, last_year))
    return forecasts.select("row_id", "test_year", "trade_date", "y_true", "y_pred")


def multi_horizon_ridge_fit(
    spark: SparkSession,
    data_dir: str,
    *,
    test_start_year: int = TEST_START_YEAR,
    penalty: float = 0.1,
) -> DataFrame:
    """Report the coefficients of one ridge regression per return horizon, on factors clipped at three sigma."""
    train = _filter_split(
        read_table(spark, data_dir, "factor_panel"), YearSplit(test_start_year), "train"
    )
    preprocessor = fit_scaling(train, FACTORS, OutlierRule("Sigma"))
    rows = [
        (target, term, moments.count, coefficient)
        for target, moments in linear.moments_per_target(
            train, preprocessor, TARGETS
        ).items()
        for term, coefficient in preprocessor.terms(linear.ridge(moments, penalty))
    ]
    return create_small_dataframe(
        spark, rows, "target string, term string, n_rows bigint, coefficient double"
    )


def elastic_net_factor_selection(
    spark: SparkSession,
    data_dir: str,
    *,
    test_start_year: int = TEST_START_YEAR,
    l1: float = 0.002,
    l2: float = 0.001,
) -> DataFrame:
    """Select factors for next month's return with an elastic net. Unselected factors have a coefficient of 0."""
    train = _filter_split(
        read_table(spark, data_dir, "factor_panel"), YearSplit(test_start_year), "train"
    )
    train = train.where(all_finite(DEFAULT_TARGET))
    preprocessor = fit_scaling(train, FACTORS, DEFAULT_RULE)
    rows = []
    if moments := linear.regression_moments(train, preprocessor, DEFAULT_TARGET):
        linear_model, objective = linear.elastic_net(moments, l1, l2)
        rows = [
            (term, coefficient, objective)
            for term, coefficient in preprocessor.terms(linear_model)
        ]
    return create_small_dataframe(
        spark, rows, "term string, coefficient double, objective double"
    )


def svm_outperformer_classifier(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    test_start_year: int = TEST_START_YEAR,
    penalty: float = 0.01,
    tolerance: float = 1e-4,
) -> DataFrame:
    """Train a linear SVM and predict which stocks outperform the per-date median return in the test years.

    Saves the ``model``.
    """
    split = YearSplit(test_start_year)
    panel = (
        read_table(spark, data_dir, "factor_panel")
        .where(
            split.contains("trade_date", "train", "test") & all_finite(DEFAULT_TARGET)
        )
        .withColumn("outperformed", F.col(DEFAULT_TARGET))
    )
    medians = exact_quantiles(panel, ["outperformed"], [0.5], ["trade_date"])
    labelled = rewrite_columns(
        panel, medians, ["outperformed"], "int({x} > {quantiles}[0])", ["trade_date"]
    )
    preprocessor = fit_robust_scaling(_filter_split(panel, split, "train"), FACTORS)
    model = fit_linear_svm(
        _filter_split(labelled, split, "train"),
        preprocessor,
        "outperformed",
        penalty,
        tolerance,
    )
    model = publish_model(spark, model, output_folder(spark, output_dir), "model")
    return (
        model.transform(_filter_split(labelled, split, "test"))
        .select("row_id", "outperformed", positive_margin().alias("margin"))
        .withColumn("prediction", (F.col("margin") > 0).cast("int"))
    )


def forest_return_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    test_start_year: int = TEST_START_YEAR,
    trees: int = 40,
    depth: int = 6,
) -> DataFrame:
    """Forecast the test years with a random forest, which can capture threshold effects and interactions.

    Saves the ``model`` and its normalised feature importances as ``importances``.
    """
    split = YearSplit(test_start_year)
    panel = read_table(spark, data_dir, "factor_panel")
    train = _filter_split(panel, split, "train").where(all_finite(DEFAULT_TARGET))
    preprocessor = fit_robust_scaling(train, FACTORS)
    output_path = output_folder(spark, output_dir)
    model = publish_model(
        spark,
        fit_random_forest(train, preprocessor, DEFAULT_TARGET, trees, depth),
        output_path,
        "model",
    )
    importances = feature_importances(model, preprocessor).items()
    save_table(
        create_small_dataframe(spark, importances, "factor string, importance double"),
        output_path,
        "importances",
    )
    return model.transform(_filter_split(panel, split, "test")).select(
        "row_id",
        "trade_date",
        finite_or_null(DEFAULT_TARGET).alias("y_true"),
        F.col("prediction").alias("y_pred"),
    )


def _refit_years(panel: DataFrame, years: Sequence[int], output_path: str) -> None:
    """Fit models for all ``years`` in shared passes, then write each model, its forecasts and a completion marker."""
    spark = panel.sparkSession
    combined_split = YearSplit(
        min(years), train_years=MAX_TRAIN_YEARS, test_years=max(years) - min(years) + 1
    )
    tuned_by_year = linear.tune_rolling_forecasters(
        panel, combined_split, years, FACTORS, DEFAULT_TARGET, "trade_date"
    )
    y_true = finite_or_null(DEFAULT_TARGET).alias("y_true")
    test = checkpoint(
        _filter_split(panel, combined_split, "test").select(
            "row_id", "trade_date", y_true, *FACTORS
        )
    )

    def write_year_outputs(year: int) -> None:
        year_df = test.where(F.year("trade_date") == year)
        if tuned_by_year[year]:
            save_model(
                spark,
                tuned_by_year[year].model,
                files.join_child_path(output_path, "models"),
                str(year),
            )
            year_df = tuned_by_year[year].model.transform(year_df)
        else:
            year_df = year_df.withColumn("y_pred", F.lit(None).cast("double"))
        save_table(
            year_df.drop(*FACTORS),
            files.join_child_path(output_path, "forecasts"),
            f"test_year={year}",
        )
        files.create_marker(
            spark,
            files.join_child_path(
                files.join_child_path(output_path, "finished"), str(year)
            ),
        )

    run_concurrently(spark, write_year_outputs, years)


def _filter_split(panel: DataFrame, split: YearSplit, split_name: str) -> DataFrame:
    return panel.where(split.contains("trade_date", split_name))
