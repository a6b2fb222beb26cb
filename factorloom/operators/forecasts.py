"""Deduplication, consensus and pairwise comparison of forecasts from multiple models."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorloom.functions.numbers import all_finite
from factorloom.operators.covariance import pairwise_moments
from factorloom.operators.latest import latest_per_key
from factorloom.operators.metrics import demean
from factorloom.operators.quantiles import sketch_quantiles, sketch_sql
from factorloom.runtime import checkpoint

CROSS_SECTION = ("model_id", "trade_date")
FORECAST_KEY = (*CROSS_SECTION, "instrument")

_DISTINCT_SKETCH_BITS = 14


def filter_scorable_forecasts(forecasts: DataFrame) -> DataFrame:
    """Keep rows with a non-null date and finite ``y_true`` and ``y_pred``. Duplicates are not removed."""
    return forecasts.where(
        F.col("trade_date").isNotNull() & all_finite("y_true", "y_pred")
    )


def latest_forecasts(forecasts: DataFrame, values: Sequence[str]) -> DataFrame:
    """Return the key, ``forecast_id`` and ``values`` of the latest row per model, date and instrument."""
    dated_df = forecasts.where(F.col("trade_date").isNotNull()).select(
        *FORECAST_KEY, "forecast_id", *values
    )
    return latest_per_key(dated_df, FORECAST_KEY, ["forecast_id"])


def current_forecasts(forecasts: DataFrame, values: Sequence[str]) -> DataFrame:
    """Return the latest rows if their ``values`` are finite. A correction with a missing value retracts a forecast."""
    return (
        latest_forecasts(forecasts, values)
        .where(all_finite(*values))
        .drop("forecast_id")
    )


def consensus_forecast(forecasts: DataFrame) -> DataFrame:
    """Compute the median of each stock's demeaned forecasts across models.

    Demeaning removes each model's offset, and the median is robust to its scale. After deduplication
    a stock has one value per model and date, which bounds the memory needed for the median.
    """
    current_df = checkpoint(current_forecasts(forecasts, ["y_pred"]))
    return (
        demean(current_df, {"y_pred": "relative"}, CROSS_SECTION)
        .repartition("trade_date", "instrument")
        .groupBy("trade_date", "instrument")
        .agg(F.sort_array(F.collect_list("relative")).alias("views"))
        .selectExpr(
            "trade_date",
            "instrument",
            "bigint(size(views)) AS n_models",
            "(views[int((size(views) - 1) / 2)] + views[int(size(views) / 2)]) / 2 AS consensus",
        )
    )


def compare_models(forecasts: DataFrame) -> DataFrame:
    """Compute each model pair's msfe difference on shared stocks, averaged over dates, and its standard error."""
    errors = current_forecasts(forecasts, ["y_true", "y_pred"]).withColumn(
        "error", F.expr("y_true - y_pred")
    )
    moments_by_date = pairwise_moments(
        errors, "model_id", "error", "instrument", ["trade_date"]
    ).where("n > 1")
    msfe_diff = (F.col("squares_a") - F.col("squares_b")) / F.col("n")
    return moments_by_date.groupBy(
        F.col("a").alias("model_a"), F.col("b").alias("model_b")
    ).agg(
        F.count("*").alias("n_dates"),
        F.sum("n").alias("n_shared"),
        F.avg(msfe_diff).alias("mean_diff"),
        (F.stddev_samp(msfe_diff) / F.sqrt(F.count("*"))).alias("std_error"),
    )


def error_profile(forecasts: DataFrame, rank_error: float) -> DataFrame:
    """Compute row counts, distinct instrument counts and absolute demeaned error quantiles per model and year.

    The distinct count has a standard error of about 1%, and quantiles are within ``rank_error`` in rank.
    """
    errors = filter_scorable_forecasts(forecasts).withColumn(
        "error", F.expr("y_true - y_pred")
    )
    probabilities = {"error_p50": 0.5, "error_p90": 0.9, "error_p99": 0.99}
    n_instruments = F.hll_sketch_estimate(
        F.hll_sketch_agg(F.xxhash64("instrument"), _DISTINCT_SKETCH_BITS)
    )
    quantiles = sketch_quantiles("sketch", list(probabilities.values()))
    return (
        demean(errors, {"error": "error"}, CROSS_SECTION)
        .groupBy("model_id", F.year("trade_date").alias("trade_year"))
        .agg(
            F.count("*").alias("n_rows"),
            n_instruments.alias("n_instruments"),
            F.expr(sketch_sql("abs(error)", rank_error)).alias("sketch"),
        )
        .withColumns(
            {name: quantiles[position] for position, name in enumerate(probabilities)}
        )
        .drop("sketch")
    )
