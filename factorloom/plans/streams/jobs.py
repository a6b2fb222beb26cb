"""Jobs that read an input table as a stream, process all available data and return the stored result.

When rerun with the same ``output_dir``, a job resumes and reads only new files. To run
continuously instead, build the same ``LiveTable`` and call ``follow``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorloom.models.text_classifiers import (
    TERM_BUCKETS,
    classify,
    fit_text_classifiers,
)
from factorloom.operators.outliers import DEFAULT_RULE, clip
from factorloom.operators.splits import YearSplit
from factorloom.operators.text import SENTIMENTS
from factorloom.plans.defaults import TEST_START_YEAR
from factorloom.roles import FACTORS
from factorloom.runtime import output_folder
from factorloom.sources import files
from factorloom.sources.storage import load_model, load_table, save_model, save_table
from factorloom.sources.tables import DEFAULT_BATCH_BYTES, read_table, stream_table
from factorloom.streaming import summaries
from factorloom.streaming.live_table import build_append_table

# Marker file written once the fitted model or bounds are fully saved, so that a restart never refits them.
_FITTED_MARKER = "fitted"


def stream_forecast_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    batch_bytes: int = DEFAULT_BATCH_BYTES,
) -> DataFrame:
    """Update each model's per-date scores as forecasts and corrections arrive."""
    forecasts = stream_table(spark, data_dir, "forecasts", batch_bytes)
    return summaries.live_forecast_scores(
        forecasts, output_folder(spark, output_dir)
    ).catch_up()


def stream_month_end_prices(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    batch_bytes: int = DEFAULT_BATCH_BYTES,
) -> DataFrame:
    """Update the month-end price table as quotes and corrections arrive."""
    quotes = stream_table(spark, data_dir, "price_quotes", batch_bytes)
    return summaries.live_month_end_prices(
        quotes, output_folder(spark, output_dir)
    ).catch_up()


def stream_strategy_drawdown(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    batch_bytes: int = DEFAULT_BATCH_BYTES,
) -> DataFrame:
    """Update each strategy's wealth and drawdown, handling late-arriving and restated returns."""
    returns = stream_table(spark, data_dir, "strategy_returns", batch_bytes)
    return summaries.live_drawdowns(
        returns, output_folder(spark, output_dir)
    ).catch_up()


def stream_user_activity(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    batch_bytes: int = DEFAULT_BATCH_BYTES,
) -> DataFrame:
    """Update each user's first and last purchase, purchase count and spend as purchases arrive."""
    purchases = stream_table(spark, data_dir, "purchases", batch_bytes)
    return summaries.live_user_activity(
        purchases, output_folder(spark, output_dir)
    ).catch_up()


def stream_daily_run_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    batch_bytes: int = DEFAULT_BATCH_BYTES,
) -> DataFrame:
    """Update the daily summary of training and test scores as log lines arrive."""
    lines = stream_table(spark, data_dir, "run_log_lines", batch_bytes)
    return summaries.live_daily_run_scores(
        lines, output_folder(spark, output_dir)
    ).catch_up()


def stream_clip_with_saved_bounds(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    batch_bytes: int = DEFAULT_BATCH_BYTES,
    test_start_year: int = TEST_START_YEAR,
) -> DataFrame:
    """Clip incoming factor values to percentile bounds fitted on the training period.

    The first run fits and saves ``bounds``. Every run loads them and appends to ``clipped``.
    """
    folder = output_folder(spark, output_dir)
    if not files.exists(spark, files.join_child_path(folder, _FITTED_MARKER)):
        panel = read_table(spark, data_dir, "factor_panel")
        train_df = panel.where(
            YearSplit(test_start_year).contains("trade_date", "train")
        )
        save_table(DEFAULT_RULE.fit(train_df, FACTORS), folder, "bounds")
        files.create_marker(spark, files.join_child_path(folder, _FITTED_MARKER))
    stream_df = stream_table(spark, data_dir, "factor_panel", batch_bytes).select(
        "row_id", "trade_date", *FACTORS
    )
    return build_append_table(
        clip(stream_df, load_table(spark, folder, "bounds"), FACTORS), folder, "clipped"
    ).catch_up()


def stream_sentiment_labels(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    batch_bytes: int = DEFAULT_BATCH_BYTES,
    test_start_year: int = TEST_START_YEAR,
    kind: str = "naive_bayes",
    buckets: int = TERM_BUCKETS,
) -> DataFrame:
    """Classify incoming news with a sentiment model trained on labelled historical data.

    The first run fits and saves ``model``. Every run loads it and appends to ``labelled``.
    """
    folder = output_folder(spark, output_dir)
    if not files.exists(spark, files.join_child_path(folder, _FITTED_MARKER)):
        is_train = YearSplit(test_start_year, valid_years=None).contains(
            "published_at", "train"
        )
        train_df = read_table(spark, data_dir, "news_sentences").where(
            is_train & F.col("label").isin(*SENTIMENTS)
        )
        save_model(
            spark,
            fit_text_classifiers(train_df, "sentence", "label", [kind], buckets)[kind],
            folder,
            "model",
        )
        files.create_marker(spark, files.join_child_path(folder, _FITTED_MARKER))
    news = stream_table(spark, data_dir, "news_sentences", batch_bytes)
    # Repartition for parallelism: a micro-batch is often a single file, and scoring costs far more than the shuffle.
    sentences = news.select("sentence_id", "published_at", "sentence").repartition(
        spark.sparkContext.defaultParallelism
    )
    labelled_df = classify(load_model(spark, folder, "model"), sentences)
    return build_append_table(
        labelled_df.drop("sentence"), folder, "labelled"
    ).catch_up()
