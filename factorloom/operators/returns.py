"""Wealth, drawdown and risk indicators for series of simple periodic returns.

A series has at most one row per date, so window sizes are bounded by the number of dates. Missing
returns are skipped and gaps are not filled. The risk-free rate is 0 and division by zero returns null.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factorloom.functions.numbers import (
    all_finite,
    finite_or_null,
    sample_stddev,
    varies,
)
from factorloom.operators.trailing import with_trailing_rows

MONTHS_PER_YEAR = 12

_COMPOUNDING_SQL = """
aggregate(
    _returns,
    struct(1D AS wealth, 1D AS peak, 0D AS worst),
    (s, r) -> struct(
        s.wealth * (1 + r) AS wealth,
        greatest(s.peak, s.wealth * (1 + r)) AS peak,
        least(s.worst, s.wealth * (1 + r) / s.peak - 1) AS worst))
"""


def with_wealth(df: DataFrame, by: Sequence[str], date: str, returns: str) -> DataFrame:
    """Add ``wealth`` compounded from 1, its running ``peak`` (including the initial 1) and the ``drawdown``.

    Wealth uses a cumulative product because a sum of logarithms is undefined for returns of -1 or less.
    """
    window = (
        Window.partitionBy(*by)
        .orderBy(date)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        df.withColumn(returns, finite_or_null(returns))
        .withColumn("wealth", F.product(1 + F.col(returns)).over(window))
        .withColumn("peak", F.greatest(F.lit(1.0), F.max("wealth").over(window)))
        .withColumn("drawdown", F.col("wealth") / F.col("peak") - 1)
    )


def performance_indicators(
    df: DataFrame,
    by: Sequence[str],
    date: str,
    returns: str,
    periods_per_year: float = MONTHS_PER_YEAR,
) -> DataFrame:
    """Compute cumulative return, annualised volatility, Sharpe, maximum drawdown, Sortino and Omega per series."""
    scale = _annualisation_factor(periods_per_year)
    r = F.col(returns)
    gain = (F.abs(r) + r) / 2
    loss = (F.abs(r) - r) / 2
    scaled_mean = F.avg(r) * scale
    stddev = sample_stddev(returns)
    return (
        with_wealth(df, by, date, returns)
        .groupBy(*by)
        .agg(
            F.count(r).alias("n_periods"),
            (F.max_by("wealth", date) - 1).alias("cumulative_return"),
            (stddev * scale).alias("volatility"),
            F.try_divide(scaled_mean, stddev).alias("sharpe"),
            F.min("drawdown").alias("max_drawdown"),
            F.try_divide(scaled_mean, F.sqrt(F.avg(loss * loss))).alias("sortino"),
            F.try_divide(F.sum(gain), F.sum(loss)).alias("omega"),
        )
    )


def relative_indicators(
    df: DataFrame,
    by: Sequence[str],
    returns: str,
    benchmark: str,
    periods_per_year: float = MONTHS_PER_YEAR,
) -> DataFrame:
    """Compute beta and annualised excess return, alpha, tracking error and information ratio against a benchmark.

    Only the ``n_periods`` with both returns are used. ``n_unmatched`` counts periods missing the benchmark return.
    """
    scale = _annualisation_factor(periods_per_year)
    excess = F.avg("_excess") * periods_per_year
    tracking_error = sample_stddev("_excess") * scale
    beta = F.when(varies(benchmark), F.regr_slope(returns, benchmark))
    return (
        df.where(all_finite(returns))
        .withColumns(
            {
                name: F.when(all_finite(benchmark), F.col(name))
                for name in (returns, benchmark)
            }
        )
        .withColumn("_excess", F.col(returns) - F.col(benchmark))
        .groupBy(*by)
        .agg(
            F.count(benchmark).alias("n_periods"),
            F.count_if(F.isnull(benchmark)).alias("n_unmatched"),
            excess.alias("excess_return"),
            beta.alias("beta"),
            ((F.avg(returns) - beta * F.avg(benchmark)) * periods_per_year).alias(
                "alpha"
            ),
            tracking_error.alias("tracking_error"),
            F.try_divide(excess, tracking_error).alias("information_ratio"),
        )
    )


def incremental_drawdown(
    df: DataFrame, by: Sequence[str], date: str, returns: str, state_col: str
) -> DataFrame:
    """Incrementally update each series' latest wealth, peak, drawdown and maximum drawdown.

    The struct column ``state_col`` holds this result for all earlier periods of the series, or null for a new series.
    """
    window = (
        Window.partitionBy(*by)
        .orderBy(date)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    prev_state = F.col(state_col)
    one = F.lit(1.0)
    r = finite_or_null(returns)
    return (
        df.withColumn(
            "wealth",
            F.coalesce(prev_state.wealth, one)
            * F.coalesce(F.product(1 + r).over(window), one),
        )
        .withColumn(
            "peak", F.greatest(one, prev_state.peak, F.max("wealth").over(window))
        )
        .withColumn("drawdown", F.col("wealth") / F.col("peak") - 1)
        .groupBy(*by)
        .agg(
            (F.count(r) + F.coalesce(F.max(prev_state.n_periods), F.lit(0))).alias(
                "n_periods"
            ),
            F.max(
                F.when(r.isNotNull(), F.col(date)).otherwise(prev_state.last_period)
            ).alias("last_period"),
            *(
                F.max_by(name, date).alias(name)
                for name in ("wealth", "drawdown", "peak")
            ),
            F.min(F.least("drawdown", prev_state.max_drawdown)).alias("max_drawdown"),
            F.max(date).alias("last_seen"),
        )
    )


def rolling_indicators(
    df: DataFrame,
    by: Sequence[str],
    date: str,
    returns: str,
    window_months: int = MONTHS_PER_YEAR,
    periods_per_year: float = MONTHS_PER_YEAR,
) -> DataFrame:
    """Compute cumulative return, maximum drawdown, volatility and Sharpe over each row's trailing window.

    Wealth restarts at 1 in every window, so an earlier total loss does not carry over.
    """
    scale = _annualisation_factor(periods_per_year)
    windows = with_trailing_rows(
        df.where(all_finite(returns)), by, date, [returns], window_months, "_window"
    )
    sum_squares_sql = (
        "aggregate(_returns, 0D, (total, r) -> total + (r - _mean) * (r - _mean))"
    )
    stddev_sql = f"""
        CASE WHEN array_min(_returns) < array_max(_returns) THEN sqrt({sum_squares_sql} / (n_periods - 1))
             WHEN n_periods > 1 THEN 0D END
    """
    return (
        windows.withColumn("_returns", F.col("_window")[returns])
        .withColumn("n_periods", F.size("_returns").cast("bigint"))
        .withColumn(
            "_mean",
            F.expr("aggregate(_returns, 0D, (total, r) -> total + r) / n_periods"),
        )
        .withColumns(
            {"_deviation": F.expr(stddev_sql), "_path": F.expr(_COMPOUNDING_SQL)}
        )
        .select(
            *by,
            date,
            "n_periods",
            (F.col("_path.wealth") - 1).alias("cumulative_return"),
            F.col("_path.worst").alias("max_drawdown"),
            (F.col("_deviation") * scale).alias("volatility"),
            F.try_divide(F.col("_mean") * scale, "_deviation").alias("sharpe"),
        )
    )


def _annualisation_factor(periods_per_year: float) -> float:
    if periods_per_year <= 0:
        raise ValueError(f"periods per year must be positive, not {periods_per_year}")
    return math.sqrt(periods_per_year)
