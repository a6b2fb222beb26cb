"""Jobs that split rows into train, validation and test sets by year. See ``YearSplit`` for the span definitions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from factorloom.operators.splits import (
    YearSplit,
    assign_folds,
    period_sizes,
    split_periods,
    with_leakage_flag,
    with_split,
)
from factorloom.plans.defaults import FIRST_FOLD_YEAR, LAST_FOLD_YEAR, TEST_START_YEAR
from factorloom.sources.tables import read_table


def split_expanding_years(
    spark: SparkSession,
    data_dir: str,
    *,
    test_start_year: int = TEST_START_YEAR,
    train_years: int | None = None,
    valid_years: int | None = 2,
    test_years: int = 2,
) -> DataFrame:
    """Assign each panel row to a split by year. By default, the training window starts at the earliest date."""
    panel = read_table(spark, data_dir, "factor_panel").select("row_id", "trade_date")
    return with_split(
        panel,
        "trade_date",
        YearSplit(test_start_year, train_years, valid_years, test_years),
    )


def split_rolling_years(
    spark: SparkSession,
    data_dir: str,
    *,
    test_start_year: int = TEST_START_YEAR,
    train_spans: Sequence[int] = (3, 30, 0),
) -> DataFrame:
    """Assign each panel row one split label per training span. Spans are capped at 16 years; 0 means unbounded."""
    split_cols = (
        YearSplit(test_start_year, n).label("trade_date").alias(f"split_{n}")
        for n in train_spans
    )
    return read_table(spark, data_dir, "factor_panel").select("row_id", *split_cols)


def split_train_test_only(
    spark: SparkSession,
    data_dir: str,
    *,
    test_start_year: int = TEST_START_YEAR,
    test_years: int = 2,
) -> DataFrame:
    """Assign news sentences to the train or test split, with no validation period."""
    sentences = read_table(spark, data_dir, "news_sentences").select(
        "sentence_id", "published_at"
    )
    return with_split(
        sentences,
        "published_at",
        YearSplit(test_start_year, valid_years=None, test_years=test_years),
    )


def split_sizes_per_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size of each panel split under each model's split settings."""
    periods = split_periods(read_table(spark, data_dir, "model_specs"))
    panel = read_table(spark, data_dir, "factor_panel")
    return period_sizes(
        panel, "trade_date", "instrument", periods, ["model_id", "split"]
    )


def walk_forward_folds(
    spark: SparkSession,
    data_dir: str,
    *,
    first_year: int = FIRST_FOLD_YEAR,
    last_year: int = LAST_FOLD_YEAR,
    train_years: int | None = 5,
    valid_years: int | None = 2,
    target_months: int = 3,
) -> DataFrame:
    """Assign panel rows to a split in each yearly fold, flagging targets that leak into the next split."""
    folds = [
        YearSplit(year, train_years, valid_years, 1)
        for year in range(first_year, last_year + 1)
    ]
    assigned_df = assign_folds(
        read_table(spark, data_dir, "factor_panel"), "trade_date", folds
    )
    flagged_df = with_leakage_flag(assigned_df, "trade_date", folds, target_months)
    return flagged_df.select("test_year", "row_id", "split", "leaks")
