"""Jobs that build portfolios and measure their performance. All use the latest record for each key."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorloom.functions.numbers import all_finite
from factorloom.operators.blending import blended_score, trailing_factor_weights
from factorloom.operators.cross_section import rank_exposures
from factorloom.operators.exposures import portfolio_tilts
from factorloom.operators.forecasts import CROSS_SECTION, current_forecasts
from factorloom.operators.latest import latest_per_key
from factorloom.operators.panel import UNKNOWN_INDUSTRY, get_latest_rows
from factorloom.operators.portfolios import (
    benchmark_returns,
    portfolio_returns,
    quantile_portfolio_returns,
    top_picks,
    turnover,
    flag_top_fraction,
)
from factorloom.operators.returns import (
    MONTHS_PER_YEAR,
    performance_indicators,
    relative_indicators,
    rolling_indicators,
    with_wealth,
)
from factorloom.roles import DEFAULT_TARGET, FACTORS
from factorloom.runtime import checkpoint, output_folder
from factorloom.sources.storage import save_table
from factorloom.sources.tables import read_table


def forecast_backtest_report(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    one_in: int = 5
) -> DataFrame:
    """Backtest each model by holding an equal-weighted portfolio of its top quintile of stocks on each date.

    Writes ``portfolio_returns`` and a ``backtest_report`` with the six performance indicators.
    """
    output_path = output_folder(spark, output_dir)
    returns = save_table(
        _model_portfolio_returns(spark, data_dir, one_in),
        output_path,
        "portfolio_returns",
    )
    return save_table(
        performance_indicators(returns, ["model_id"], "trade_date", "ret"),
        output_path,
        "backtest_report",
    )


def forecast_excess_returns(
    spark: SparkSession, data_dir: str, *, one_in: int = 5
) -> DataFrame:
    """Compare each model's top quintile with the value-weighted market to separate alpha from market exposure.

    Returns one row per model with holdings. ``n_unmatched`` counts its dates with no market return in the panel.
    """
    market = industry_benchmark_returns(spark, data_dir).select(
        "trade_date", "market_return"
    )
    returns = _model_portfolio_returns(spark, data_dir, one_in)
    joined = returns.join(market.dropDuplicates(["trade_date"]), "trade_date", "left")
    return relative_indicators(joined, ["model_id"], "ret", "market_return")


def portfolio_turnover_costs(
    spark: SparkSession, data_dir: str, *, one_in: int = 5, cost: float = 0.002
) -> DataFrame:
    """Compute each model's turnover per date and its returns net of ``cost`` per unit of turnover."""
    holdings = _flag_top_stocks(spark, data_dir, one_in).where("held")
    turnover_df = turnover(holdings, ["model_id"], "trade_date", "instrument", "y_true")
    net_returns = turnover_df.withColumn(
        "net_return", F.col("gross_return") - cost * F.col("turnover")
    )
    wealth = with_wealth(net_returns, ["model_id"], "trade_date", "net_return")
    return wealth.withColumnRenamed("wealth", "net_wealth").drop("peak", "drawdown")


def holdings_factor_exposure(
    spark: SparkSession, data_dir: str, *, one_in: int = 5
) -> DataFrame:
    """Compute each model's factor exposures as the mean rank of its top quintile, scaled from -0.5 to 0.5.

    The equal-weighted market and missing values have exposure 0. ``n_unmatched`` counts holdings not in the panel.
    """
    panel = get_latest_rows(read_table(spark, data_dir, "factor_panel"), FACTORS)
    exposures = rank_exposures(panel, FACTORS, "trade_date")
    holdings = _flag_top_stocks(spark, data_dir, one_in).where("held")
    return portfolio_tilts(
        holdings, exposures, FACTORS, ["model_id"], "trade_date", "instrument"
    )


def multi_factor_stock_selection(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    months: int = 12,
    one_in: int = 5
) -> DataFrame:
    """Hold the top quintile by a composite score that weights each factor by how well it ranked recent returns.

    Writes per-date ``factor_weights``, ``portfolio_returns`` and a ``backtest_report`` with the six indicators.
    """
    panel = checkpoint(
        get_latest_rows(
            read_table(spark, data_dir, "factor_panel"), [DEFAULT_TARGET, *FACTORS]
        )
    )
    output_path = output_folder(spark, output_dir)
    weights = trailing_factor_weights(
        panel, FACTORS, DEFAULT_TARGET, "trade_date", months
    )
    scored = blended_score(
        panel, save_table(weights, output_path, "factor_weights"), FACTORS, "trade_date"
    )
    # Round so that floating-point summation order does not break ties between stocks with equal scores.
    rounded = scored.withColumn("rounded", F.round("score", 10))
    flagged = checkpoint(
        flag_top_fraction(rounded, ["trade_date"], "instrument", "rounded", one_in)
    )
    returns = save_table(
        portfolio_returns(flagged, ["trade_date"], DEFAULT_TARGET),
        output_path,
        "portfolio_returns",
    )
    save_table(
        performance_indicators(returns, [], "trade_date", "ret"),
        output_path,
        "backtest_report",
    )
    return flagged.select("trade_date", "instrument", "score", "held")


def backtest_indicators(
    spark: SparkSession, data_dir: str, *, periods_per_year: float = MONTHS_PER_YEAR
) -> DataFrame:
    """Compute each strategy's cumulative return, volatility, maximum drawdown and Sharpe, Sortino and Omega ratios."""
    returns = _read_latest_returns(spark, data_dir)
    return performance_indicators(
        returns, ["strategy_id"], "period_end", "ret", periods_per_year
    )


def wealth_drawdown_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each strategy's wealth, running peak and drawdown after each period with a finite return."""
    returns = _read_latest_returns(spark, data_dir).where(all_finite("ret"))
    return with_wealth(returns, ["strategy_id"], "period_end", "ret").drop("ret")


def rolling_risk_indicators(
    spark: SparkSession, data_dir: str, *, months: int = 12
) -> DataFrame:
    """Compute each strategy's rolling return, drawdown, volatility and Sharpe ratio over the trailing months."""
    return rolling_indicators(
        _read_latest_returns(spark, data_dir),
        ["strategy_id"],
        "period_end",
        "ret",
        months,
    )


def quintile_portfolio_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort stocks into quintile portfolios per factor and date, and compute their next-month returns."""
    panel = get_latest_rows(
        read_table(spark, data_dir, "factor_panel"), [DEFAULT_TARGET, *FACTORS]
    )
    returns = quantile_portfolio_returns(
        panel, FACTORS, "trade_date", DEFAULT_TARGET, "market_value", layers=5
    )
    return returns.withColumnRenamed("layer", "quintile")


def factor_long_short_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the six indicators for each factor's equal-weighted long-short portfolio (top minus bottom quintile).

    Dates on which ties leave the top quintile empty are skipped.
    """
    top, bottom = (
        F.max(F.when(F.col("quintile") == quintile, F.col("equal_return")))
        for quintile in (5, 1)
    )
    quintile_returns = quintile_portfolio_returns(spark, data_dir)
    spreads = quintile_returns.groupBy("factor", "trade_date").agg(
        (top - bottom).alias("ret")
    )
    return performance_indicators(spreads, ["factor"], "trade_date", "ret")


def top_stock_picks(spark: SparkSession, data_dir: str, *, size: int = 10) -> DataFrame:
    """List each model's top-ranked stocks per date and flag new positions."""
    forecasts = current_forecasts(read_table(spark, data_dir, "forecasts"), ["y_pred"])
    picks = top_picks(
        forecasts, ["model_id"], "trade_date", "instrument", "y_pred", size
    )
    return picks.select(*CROSS_SECTION, "pick_rank", "instrument", "y_pred", "is_new")


def industry_benchmark_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute value-weighted industry and market returns to use as backtest benchmarks."""
    panel = get_latest_rows(
        read_table(spark, data_dir, "factor_panel"),
        ["industry", DEFAULT_TARGET, "market_value"],
    )
    filled_panel = panel.fillna({"industry": UNKNOWN_INDUSTRY})
    return benchmark_returns(
        filled_panel, "trade_date", "industry", DEFAULT_TARGET, "market_value"
    )


def _model_portfolio_returns(
    spark: SparkSession, data_dir: str, one_in: int
) -> DataFrame:
    return portfolio_returns(
        _flag_top_stocks(spark, data_dir, one_in), CROSS_SECTION, "y_true"
    )


def _flag_top_stocks(spark: SparkSession, data_dir: str, one_in: int) -> DataFrame:
    forecasts = current_forecasts(
        read_table(spark, data_dir, "forecasts"), ["y_true", "y_pred"]
    )
    return flag_top_fraction(forecasts, CROSS_SECTION, "instrument", "y_pred", one_in)


def _read_latest_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    returns = read_table(spark, data_dir, "strategy_returns").select(
        "strategy_id", "period_end", "entry_id", "ret"
    )
    return latest_per_key(returns, ["strategy_id", "period_end"], ["entry_id"]).drop(
        "entry_id"
    )
