"""Jobs that score and compare return forecasts. ``operators.metrics`` defines the three metrics.

Duplicate rows and keys are included unless a job says that it deduplicates or uses the latest forecasts.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from factorloom.functions.calendar import stamp
from factorloom.functions.numbers import all_finite
from factorloom.operators.forecasts import (
    CROSS_SECTION,
    compare_models,
    consensus_forecast,
    error_profile,
    filter_scorable_forecasts,
)
from factorloom.operators.latest import deduplicate
from factorloom.operators.metrics import (
    METRICS,
    demean,
    deviation_metrics,
    evaluate,
    resolve_metric_names,
)
from factorloom.operators.outliers import OutlierRule, cells_with_bounds
from factorloom.operators.panel import (
    UNKNOWN_INDUSTRY,
    flatten_horizons,
    with_panel_columns,
)
from factorloom.operators.splits import YearSplit, split_periods, with_split
from factorloom.operators.trailing import trailing_means
from factorloom.plans.defaults import TEST_START_YEAR
from factorloom.roles import DEFAULT_TARGET, HORIZON_TARGETS, TARGETS
from factorloom.runtime import checkpoint, output_folder
from factorloom.sources.storage import save_table
from factorloom.sources.tables import read_table


def signal_out_of_sample_score(
    spark: SparkSession,
    data_dir: str,
    *,
    factor: str = "pct_change",
    unit: float = 100,
    test_start_year: int = TEST_START_YEAR,
    method: str = "MAD",
) -> DataFrame:
    """Evaluate how well one factor predicts next month's return, in and out of sample.

    The signal is the factor divided by ``unit``, clipped to bounds fitted on the training years.
    Per-date scores are averaged within each split.
    """
    rule = OutlierRule(method)
    split = YearSplit(test_start_year)
    signals = (
        read_table(spark, data_dir, "factor_panel")
        .where(split.contains("trade_date") & all_finite(factor))
        .select("trade_date", DEFAULT_TARGET, (F.col(factor) / unit).alias("signal"))
    )
    bounds = rule.fit(signals.where(split.contains("trade_date", "train")), ["signal"])
    df = with_split(signals.where(all_finite(DEFAULT_TARGET)), "trade_date", split)
    scores = evaluate(
        cells_with_bounds(df, bounds, ["signal"]),
        DEFAULT_TARGET,
        "clipped",
        metric="all",
        date="trade_date",
        by=["split", "lower_bound", "upper_bound"],
        missing="drop",
    )
    return scores.select(
        "split", "n_rows", "n_dates", "lower_bound", "upper_bound", *METRICS
    )


def write_evaluation_report(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    metric: str = "msfe",
    date: str | None = None,
    weight: str | float = 1,
) -> DataFrame:
    """Score each model on one metric or ``all``, pooled or averaged over a ``date`` column.

    Returns two rows per model: one in strict mode and one with incomplete input rows dropped.
    Writes ``evaluation_report`` with the run timestamp.
    """
    resolve_metric_names(metric)
    forecasts = read_table(spark, data_dir, "forecasts")
    report = evaluate(
        forecasts,
        metric=metric,
        date=date,
        weight=weight,
        by=["model_id"],
        missing="both",
    )
    output_path = output_folder(spark, output_dir)
    return save_table(
        report.withColumn("run_at", stamp()), output_path, "evaluation_report"
    ).drop("run_at")


def forecast_evaluation_report(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write the standard evaluation report: all three metrics per model, averaged over trade dates."""
    return write_evaluation_report(
        spark, data_dir, output_dir=output_dir, metric="all", date="trade_date"
    )


def score_per_date(
    spark: SparkSession, data_dir: str, *, missing: str = "strict"
) -> DataFrame:
    """Score each model per date. By default, any missing value makes that model's scores null for the date."""
    forecasts = read_table(spark, data_dir, "forecasts").where(
        F.isnotnull("trade_date")
    )
    return evaluate(forecasts, metric="all", by=CROSS_SECTION, missing=missing)


def score_pooled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pooled scores for each model, both in strict mode and with incomplete rows dropped."""
    return evaluate(
        read_table(spark, data_dir, "forecasts"),
        metric="all",
        by=["model_id"],
        missing="both",
    )


def score_weighted(
    spark: SparkSession, data_dir: str, *, weight: str | float = "weight"
) -> DataFrame:
    """Score each model with a weight column or constant, both averaged over dates and pooled."""
    forecasts = filter_scorable_forecasts(read_table(spark, data_dir, "forecasts"))
    # Treat the pooled scope as a single period so that both scopes share the same scans.
    scopes = F.expr(
        "stack(2, 'by_date', unix_date(trade_date), 'pooled', 0) AS (scope, period)"
    )
    scores = evaluate(
        forecasts.select("*", scopes),
        metric="all",
        date="period",
        weight=weight,
        by=["model_id", "scope"],
        missing="drop",
    )
    return scores.where("n_rows > 0").drop("n_dates")


def cross_section_demean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate on ``forecast_id``, then demean actual and predicted values within each model and date."""
    forecasts = filter_scorable_forecasts(read_table(spark, data_dir, "forecasts"))
    output_columns = {"y_true": "true_demeaned", "y_pred": "pred_demeaned"}
    forecasts = checkpoint(
        deduplicate(
            forecasts.select("forecast_id", *CROSS_SECTION, *output_columns),
            ["forecast_id"],
        )
    )
    return demean(forecasts, output_columns, CROSS_SECTION).drop(*output_columns)


def flatten_horizon_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode multi-horizon forecasts into one row per horizon, paired with the realised return from the panel."""
    forecasts = read_table(spark, data_dir, "horizon_forecasts")
    panel = read_table(spark, data_dir, "factor_panel")
    pairs = flatten_horizons(
        with_panel_columns(forecasts, panel, TARGETS), "preds", HORIZON_TARGETS
    )
    return pairs.select(
        "vector_id",
        "horizon",
        "model_id",
        "trade_date",
        "instrument",
        "y_true",
        "y_pred",
    )


def score_horizons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each multi-horizon model per horizon and pooled across horizons (labelled ``all``)."""
    pairs = flatten_horizon_pairs(spark, data_dir).where(all_finite("y_true", "y_pred"))
    exploded_pairs = pairs.withColumn(
        "horizon", F.explode(F.array("horizon", F.lit("all")))
    )
    return evaluate(
        exploded_pairs, metric="all", by=["model_id", "horizon"]
    ).withColumnRenamed("n_rows", "n_pairs")


def score_by_industry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each model per industry. Values are demeaned within each model and date, across industries."""
    demeaned = demean(
        filter_scorable_forecasts(read_table(spark, data_dir, "forecasts")),
        {"y_true": "a", "y_pred": "b"},
        CROSS_SECTION,
    )
    return (
        with_panel_columns(
            demeaned, read_table(spark, data_dir, "factor_panel"), ["industry"]
        )
        .fillna({"industry": UNKNOWN_INDUSTRY})
        .groupBy("model_id", "industry")
        .agg(F.count("*").alias("n_rows"), *deviation_metrics("a", "b"))
    )


def score_trailing_year(
    spark: SparkSession, data_dir: str, *, months: int = 12
) -> DataFrame:
    """Track model decay by averaging per-date scores over a rolling window of ``months`` calendar months."""
    scores = evaluate(
        filter_scorable_forecasts(read_table(spark, data_dir, "forecasts")),
        metric="all",
        by=CROSS_SECTION,
    )
    return trailing_means(scores, ["model_id"], "trade_date", METRICS, months)


def model_selection_by_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank models with the same test start year by MSFE on their own validation years, and report test MSFE."""
    scores = evaluate(
        filter_scorable_forecasts(read_table(spark, data_dir, "forecasts")),
        by=CROSS_SECTION,
    )
    periods = split_periods(read_table(spark, data_dir, "model_specs")).where(
        "split != 'train'"
    )
    in_period = F.year("trade_date").between(F.col("first_year"), F.col("end_year") - 1)
    msfe_aggregates = (
        F.avg(F.when(in_period & (F.col("split") == split_name), F.col("msfe"))).alias(
            f"{split_name}_msfe"
        )
        for split_name in ("valid", "test")
    )
    # Round so that floating-point error from summation order does not break ties between models.
    rank_window = Window.partitionBy("test_start_year").orderBy(
        F.round("valid_msfe", 12).asc_nulls_last(), "model_id"
    )
    return (
        periods.join(scores, "model_id", "left")
        .groupBy("model_id", "test_start_year")
        .agg(*msfe_aggregates)
        .withColumn(
            "valid_rank",
            F.when(F.isnotnull("valid_msfe"), F.row_number().over(rank_window)),
        )
    )


def forecast_ensemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the models' latest forecasts into one robust consensus per stock and date."""
    return consensus_forecast(read_table(spark, data_dir, "forecasts"))


def model_pair_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the latest forecasts of each pair of models. A negative ``mean_diff`` favours ``model_a``."""
    return compare_models(read_table(spark, data_dir, "forecasts"))


def forecast_error_profile_approx(
    spark: SparkSession, data_dir: str, *, rank_error: float = 0.002
) -> DataFrame:
    """Estimate each model's yearly coverage and the tail quantiles of its demeaned errors, using sketches."""
    return error_profile(read_table(spark, data_dir, "forecasts"), rank_error)
