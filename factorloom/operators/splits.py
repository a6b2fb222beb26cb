"""Train, validation and test splits by calendar year."""

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from factorloom.functions.parsing import parse_timestamp
from factorloom.functions.sql import quote
from factorloom.runtime import checkpoint, collect_aggregates
from factorloom.validation import require_choice, require_columns

SPLIT_NAMES = ("train", "valid", "test")
MAX_TRAIN_YEARS = 16
DEFAULT_TEST_YEARS = 2


@dataclass(frozen=True)
class YearSplit:
    """Contiguous train, validation and test periods. The test period starts on 1 January of ``test_start_year``.

    If ``train_years`` is ``None`` or 0, the training period has no lower bound; otherwise it is capped at
    ``max_train_years``. If ``valid_years`` is ``None``, 0 or negative, there is no validation period. There is
    no gap between periods, so forward-looking targets near the end of one leak into the next.
    """

    test_start_year: int
    train_years: int | None = None
    valid_years: int | None = 2
    test_years: int | None = DEFAULT_TEST_YEARS
    max_train_years: int = MAX_TRAIN_YEARS

    def years(self, split_name: str) -> tuple[int | None, int]:
        """Return the split's start year (``None`` if unbounded) and exclusive end year."""
        require_choice("split", split_name, SPLIT_NAMES)
        if split_name == "test":
            n_years = DEFAULT_TEST_YEARS if self.test_years is None else self.test_years
            return self.test_start_year, self.test_start_year + n_years
        valid_start = self.test_start_year - max(self.valid_years or 0, 0)
        if split_name == "valid":
            return valid_start, self.test_start_year
        if not self.train_years:
            return None, valid_start
        return valid_start - min(self.train_years, self.max_train_years), valid_start

    def contains(self, date_col: str, *split_names: str) -> Column:
        """Return a predicate that matches dates in any of ``split_names`` (all splits by default).

        The column is compared with literals, so predicate pushdown lets Parquet scans skip other years.
        """
        return reduce(
            operator.or_,
            (
                F.expr(self._contains_sql(date_col, name))
                for name in split_names or SPLIT_NAMES
            ),
        )

    def label(self, date_col: str) -> Column:
        """Label each date ``train``, ``valid`` or ``test``. Null and out-of-range dates get null."""
        cases = " ".join(
            f"WHEN {self._contains_sql(date_col, name)} THEN '{name}'"
            for name in SPLIT_NAMES
        )
        return F.expr(f"CASE {cases} END")

    def _contains_sql(self, date_col: str, split_name: str) -> str:
        start, end = self.years(split_name)
        before_end = f"{quote(date_col)} < DATE '{end:04d}-01-01'"
        return (
            before_end
            if start is None
            else f"{quote(date_col)} >= DATE '{start:04d}-01-01' AND {before_end}"
        )


def with_split(
    df: DataFrame, date_col: str, split: YearSplit, output_col: str = "split"
) -> DataFrame:
    """Label each row with its split. String dates are parsed strictly, so malformed values fail the job."""
    require_columns(df, [date_col])
    if not isinstance(df.schema[date_col].dataType, StringType):
        return df.withColumn(output_col, split.label(date_col))
    parsed = df.withColumn("_moment", parse_timestamp(quote(date_col), strict=True))
    return parsed.withColumn(output_col, split.label("_moment")).drop("_moment")


def assign_folds(df: DataFrame, date_col: str, folds: Sequence[YearSplit]) -> DataFrame:
    """Explode each row into one row per fold it belongs to, adding ``test_year`` and ``split``."""
    fold_labels = [
        F.struct(
            F.lit(fold.test_start_year).alias("test_year"),
            fold.label(date_col).alias("split"),
        )
        for fold in folds
    ]
    return df.select("*", F.inline(F.array(*fold_labels))).where(
        F.col("split").isNotNull()
    )


def with_leakage_flag(
    df: DataFrame, date_col: str, folds: Sequence[YearSplit], target_months: int
) -> DataFrame:
    """Add ``leaks``, flagging train and validation rows from ``assign_folds`` whose target extends past their split."""
    leaks = F.lit(False)
    for split_name in ("train", "valid"):
        end_years_sql = ", ".join(
            f"{fold.test_start_year}, {fold.years(split_name)[1]}" for fold in folds
        )
        crosses_boundary = F.year(F.add_months(date_col, target_months)) >= F.expr(
            f"map({end_years_sql})[test_year]"
        )
        leaks |= (F.col("split") == split_name) & crosses_boundary
    return df.withColumn("leaks", leaks)


def split_periods(specs: DataFrame) -> DataFrame:
    """Expand each spec into ``split``, ``first_year`` and ``end_year`` rows, following ``YearSplit.years``.

    ``specs`` must contain ``test_start_year``, ``train_year_span``, ``valid_year_span`` and ``test_year_span``.
    """
    test_start = F.col("test_start_year")
    valid_start = test_start - F.greatest("valid_year_span", F.lit(0))
    train_span = F.col("train_year_span")
    train_start = F.when(
        train_span != 0, valid_start - F.least(train_span, F.lit(MAX_TRAIN_YEARS))
    )
    test_end = test_start + F.coalesce("test_year_span", F.lit(DEFAULT_TEST_YEARS))
    boundaries = (train_start, valid_start, test_start, test_end)
    periods = [
        F.struct(
            F.lit(split_name).alias("split"),
            start.alias("first_year"),
            end.alias("end_year"),
        )
        for split_name, start, end in zip(
            SPLIT_NAMES, boundaries[:-1], boundaries[1:], strict=True
        )
    ]
    return specs.select("*", F.inline(F.array(*periods)))


def period_sizes(
    df: DataFrame,
    date_col: str,
    instrument_col: str,
    periods: DataFrame,
    keys: Sequence[str],
) -> DataFrame:
    """Compute the row count, distinct date and instrument counts, and date range of ``df`` per ``split_periods`` row.

    ``df`` is pre-aggregated to a few rows per year, so the cost does not grow with the number of periods.
    Each instrument is counted once per period, in the first year it appears in that period.
    """
    yearly_stats = checkpoint(_yearly_sizes(df, date_col, instrument_col))
    year_range = collect_aggregates(
        yearly_stats, first=F.min("year"), last=F.max("year")
    )
    first = F.greatest("first_year", F.lit(year_range["first"] or 0))
    last = F.least(F.col("end_year") - 1, F.lit(year_range["last"] or 0))
    period_years = periods.withColumn(
        "year", F.explode_outer(F.when(first <= last, F.sequence(first, last)))
    )
    is_first_occurrence = F.col("previous_year").isNull() | (
        F.col("previous_year") < F.col("first_year")
    )
    return (
        period_years.join(yearly_stats, "year", "left")
        .groupBy(*keys)
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum("n_dates").alias("n_dates"),
            F.sum(F.when(is_first_occurrence, F.col("n_instruments"))).alias(
                "n_instruments"
            ),
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
        )
        .fillna(0, ["n_rows", "n_dates", "n_instruments"])
    )


def _yearly_sizes(df: DataFrame, date_col: str, instrument_col: str) -> DataFrame:
    dated_df = df.where(F.col(date_col).isNotNull()).withColumn(
        "year", F.year(date_col)
    )
    date_stats = (
        dated_df.groupBy("year", date_col)
        .count()
        .groupBy("year")
        .agg(
            F.sum("count").alias("n_rows"),
            F.count("*").alias("n_dates"),
            F.min(date_col).alias("first_date"),
            F.max(date_col).alias("last_date"),
        )
    )
    instrument_counts = (
        dated_df.select(instrument_col, "year")
        .distinct()
        .withColumn(
            "previous_year",
            F.lag("year").over(Window.partitionBy(instrument_col).orderBy("year")),
        )
        .groupBy("year", "previous_year")
        .agg(F.count("*").alias("n_instruments"))
    )
    return date_stats.unionByName(instrument_counts, allowMissingColumns=True)
