"""Combine factors into a composite score, using trailing weights to avoid look-ahead bias."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorloom.functions.calendar import month_number
from factorloom.functions.sql import quote
from factorloom.operators.columnwise import rewrite_columns
from factorloom.operators.cross_section import rank_correlations, rank_exposures
from factorloom.operators.groups import lookup_join


def trailing_factor_weights(
    df: DataFrame, columns: Sequence[str], target: str, date: str, months: int
) -> DataFrame:
    """Compute ``weight`` per date and ``factor`` as the mean rank correlation over the preceding ``months``.

    The lookback window excludes the current month. Factors with no defined correlation in the window are omitted.
    """
    month = month_number(date)
    monthly_weights = (
        rank_correlations(df, columns, target, date)
        .withColumn("_month", F.explode(F.sequence(month + 1, month + months)))
        .groupBy("_month", "factor")
        .agg(F.avg("ic").alias("weight"))
    )
    return (
        df.select(date, month.alias("_month"))
        .distinct()
        .join(monthly_weights, "_month")
        .drop("_month")
    )


def blended_score(
    df: DataFrame, weights: DataFrame, columns: Sequence[str], date: str
) -> DataFrame:
    """Replace ``columns`` with ``score``, the weighted sum of their ``rank_exposures``. Drop dates without weights."""
    matched_df = lookup_join(df, weights.select(date).distinct(), [date], "inner")
    exposures = rank_exposures(matched_df, columns, date)
    weighted_exposures = rewrite_columns(
        exposures, weights, columns, "coalesce({weight} * {x}, 0D)", [date]
    )
    return weighted_exposures.withColumn(
        "score", F.expr(" + ".join(map(quote, columns)))
    ).drop(*columns)
