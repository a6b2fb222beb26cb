"""Trailing calendar-month windows over tables with one row per series and date."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factorloom.functions.calendar import month_start

_MAX_DAYS_PER_MONTH = 31


def with_trailing_rows(
    df: DataFrame,
    keys: Sequence[str],
    date_col: str,
    columns: Sequence[str],
    months: int,
    output_col: str,
) -> DataFrame:
    """Add an array of the rows from the start of the month ``months - 1`` months earlier through the row's date.

    The array is sorted by date and has at most one entry per day. Missing dates are not filled.
    """
    if months < 1:
        raise ValueError(f"a trailing window needs at least one month, not {months}")
    window = (
        Window.partitionBy(*keys)
        .orderBy(F.unix_date(date_col))
        .rangeBetween(-_MAX_DAYS_PER_MONTH * months, 0)
    )
    candidates = F.collect_list(F.struct(date_col, *columns)).over(window)
    return (
        df.withColumn("_since", month_start(date_col, 1 - months))
        .withColumn(
            output_col,
            F.filter(candidates, lambda row: row[date_col] >= F.col("_since")),
        )
        .drop("_since")
    )


def trailing_means(
    df: DataFrame,
    keys: Sequence[str],
    date_col: str,
    columns: Sequence[str],
    months: int = 12,
) -> DataFrame:
    """Compute ``n_dates`` and each column's mean over every row's trailing window. Means ignore nulls."""
    windowed_df = with_trailing_rows(df, keys, date_col, columns, months, "_window")
    return (
        windowed_df.select(*keys, date_col, F.explode("_window").alias("_row"))
        .groupBy(*keys, date_col)
        .agg(
            F.count("*").alias("n_dates"),
            *(F.avg(F.col("_row")[name]).alias(name) for name in columns),
        )
    )
