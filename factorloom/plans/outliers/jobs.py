"""Jobs that fit outlier bounds for the panel's factors and use them to clip or trim values.

Bounds are fitted on finite values only, and rows with duplicate keys are all included.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorloom.functions.numbers import nan_to_null
from factorloom.operators.outliers import (
    BOUND_COLUMNS,
    METHODS,
    OutlierRule,
    cells_with_bounds,
    clip,
    count_outliers,
    expanding_percentile_bounds,
    percentile_bounds,
    treat_outliers,
)
from factorloom.operators.panel import UNKNOWN_INDUSTRY
from factorloom.operators.splits import YearSplit, with_split
from factorloom.plans.defaults import FIRST_FOLD_YEAR, LAST_FOLD_YEAR, TEST_START_YEAR
from factorloom.roles import DEFAULT_TARGET, FACTORS
from factorloom.runtime import output_folder, run_concurrently
from factorloom.sources.storage import load_table, save_table
from factorloom.sources.tables import read_table


def prepare_model_datasets(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    test_start_year: int = TEST_START_YEAR,
    train_years: int | None = None,
    valid_years: int | None = 2,
    test_years: int = 2,
    method: str = "MAD",
) -> DataFrame:
    """Write training, validation and test sets with factors clipped to bounds fitted on the training years.

    Saves ``bounds`` and ``datasets`` (partitioned by split), and returns the saved dataset rows.
    """
    rule = OutlierRule(method)
    split = YearSplit(test_start_year, train_years, valid_years, test_years)
    panel = read_table(spark, data_dir, "factor_panel")
    output_path = output_folder(spark, output_dir)
    bounds = save_table(
        rule.fit(panel.where(split.contains("trade_date", "train")), FACTORS),
        output_path,
        "bounds",
    )
    df = with_split(
        panel.where(split.contains("trade_date")), "trade_date", split
    ).select(
        "row_id",
        "split",
        "trade_date",
        "instrument",
        nan_to_null(DEFAULT_TARGET).alias(DEFAULT_TARGET),
        *FACTORS,
    )
    return save_table(
        clip(df, bounds, FACTORS), output_path, "datasets", partition_by=["split"]
    )


def saved_bounds_reapply(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    name: str = "sigma_bounds",
    from_year: int = TEST_START_YEAR,
) -> DataFrame:
    """Fit and save three-sigma bounds on the years before ``from_year``, then reload them to clip later rows."""
    in_train_period = YearSplit(from_year, valid_years=None).contains(
        "trade_date", "train"
    )
    bounds = OutlierRule("Sigma").fit(
        read_table(spark, data_dir, "factor_panel").where(in_train_period), FACTORS
    )
    output_path = output_folder(spark, output_dir)
    save_table(bounds, output_path, name)
    return apply_saved_bounds(
        spark, data_dir, bounds_dir=output_path, name=name, from_year=from_year
    )


def apply_saved_bounds(
    spark: SparkSession,
    data_dir: str,
    *,
    bounds_dir: str,
    name: str = "sigma_bounds",
    from_year: int = TEST_START_YEAR,
) -> DataFrame:
    """Clip rows from ``from_year`` onwards to previously saved bounds, without reading the training data.

    Returns one row per panel row and factor. Fails if the bounds table is missing or omits a factor.
    """
    bounds = load_table(spark, bounds_dir, name)
    in_train_period = YearSplit(from_year, valid_years=None).contains(
        "trade_date", "train"
    )
    panel = (
        read_table(spark, data_dir, "factor_panel")
        .where(~in_train_period)
        .select("row_id", *FACTORS)
    )
    return cells_with_bounds(panel, bounds, FACTORS).select(
        "row_id", "factor", "clipped", *BOUND_COLUMNS
    )


def bounds_mad(spark: SparkSession, data_dir: str, *, n: float = 5) -> DataFrame:
    """Compute each factor's bounds as its exact median plus or minus ``n`` median absolute deviations."""
    return OutlierRule("MAD", n_mad=n).fit(
        read_table(spark, data_dir, "factor_panel"), FACTORS
    )


def bounds_sigma(spark: SparkSession, data_dir: str, *, n: float = 3) -> DataFrame:
    """Compute each factor's bounds as its mean plus or minus ``n`` sample standard deviations."""
    return OutlierRule("Sigma", n_sigma=n).fit(
        read_table(spark, data_dir, "factor_panel"), FACTORS
    )


def bounds_percentile(
    spark: SparkSession, data_dir: str, *, lower: float = 0.05, upper: float = 0.95
) -> DataFrame:
    """Compute each factor's bounds as its exact ``lower`` and ``upper`` quantiles."""
    return percentile_bounds(
        read_table(spark, data_dir, "factor_panel"), FACTORS, lower, upper
    )


def bounds_percentile_approx(
    spark: SparkSession, data_dir: str, *, rank_error: float = 0.001
) -> DataFrame:
    """Compute approximate 10th and 90th percentile bounds for each factor in a single pass."""
    return OutlierRule(rank_error=rank_error).fit(
        read_table(spark, data_dir, "factor_panel"), FACTORS
    )


def bounds_mad_approx(
    spark: SparkSession, data_dir: str, *, rank_error: float = 0.001
) -> DataFrame:
    """Compute approximate MAD bounds per industry and factor, omitting groups with no finite values."""
    panel = read_table(spark, data_dir, "factor_panel").fillna(
        {"industry": UNKNOWN_INDUSTRY}
    )
    return (
        OutlierRule("MAD", rank_error=rank_error)
        .fit(panel, FACTORS, ["industry"])
        .where("n_values > 0")
    )


def walk_forward_bounds(
    spark: SparkSession,
    data_dir: str,
    *,
    first_year: int = FIRST_FOLD_YEAR,
    last_year: int = LAST_FOLD_YEAR,
    valid_years: int = 2,
) -> DataFrame:
    """Fit exact 10th and 90th percentile bounds on the expanding training window of each yearly fold."""
    earliest_fold_year = F.year("trade_date") + max(valid_years, 0) + 1
    in_any_train_period = YearSplit(last_year, valid_years=valid_years).contains(
        "trade_date", "train"
    )
    panel = read_table(spark, data_dir, "factor_panel").where(in_any_train_period)
    panel = panel.withColumn("test_year", earliest_fold_year)
    return expanding_percentile_bounds(
        panel, FACTORS, "test_year", range(first_year, last_year + 1)
    )


def clip_percentile_default(
    spark: SparkSession,
    data_dir: str,
    *,
    method: str = "Percentile",
    **rule_options: float,
) -> DataFrame:
    """Winsorise each factor, by default to its own 10th and 90th percentiles.

    ``rule_options`` are passed to ``OutlierRule``. To fit on another table or to also return the bounds, call
    ``treat_outliers``.
    """
    rule = OutlierRule(method, **rule_options)
    panel = read_table(spark, data_dir, "factor_panel").select("row_id", *FACTORS)
    return treat_outliers(panel, FACTORS, rule).data


def trim_mad_per_factor(
    spark: SparkSession, data_dir: str, *, method: str = "MAD", **rule_options: float
) -> DataFrame:
    """Return the factor values strictly within their bounds, dropping outliers instead of clipping them."""
    rule = OutlierRule(method, **rule_options)
    panel = read_table(spark, data_dir, "factor_panel").select("row_id", *FACTORS)
    return treat_outliers(panel, FACTORS, rule, action="trim").data


def outlier_method_comparison(
    spark: SparkSession, data_dir: str, *, test_start_year: int = TEST_START_YEAR
) -> DataFrame:
    """Count the values that each outlier method, fitted on the training years, would clip or trim in each split."""
    split = YearSplit(test_start_year)
    panel = read_table(spark, data_dir, "factor_panel").where(
        split.contains("trade_date")
    )
    train = panel.where(split.contains("trade_date", "train"))

    def fit_bounds(method: str) -> DataFrame:
        bounds = OutlierRule(method).fit(train, FACTORS).where("n_values > 1")
        return bounds.select(F.lit(method).alias("method"), "factor", *BOUND_COLUMNS)

    bounds = reduce(DataFrame.unionByName, run_concurrently(spark, fit_bounds, METHODS))
    df = with_split(panel, "trade_date", split).withColumn(
        "method", F.explode(F.lit(list(METHODS)))
    )
    return count_outliers(df, bounds, FACTORS, by=["method"], within=["split"]).select(
        "method",
        "factor",
        "split",
        *BOUND_COLUMNS,
        "n_below",
        "n_above",
        "n_inside",
        "n_on_bound",
        "clipped_mean",
    )
