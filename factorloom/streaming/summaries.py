"""Summary tables over streams of forecasts, prices, returns, payments and log lines.

Each uses the same operators as its batch counterpart and accepts arbitrarily late rows, so the final
table does not depend on batch sizes, arrival order or restarts.
"""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorloom.operators.forecasts import CROSS_SECTION, latest_forecasts
from factorloom.operators.groups import Lookup, lookup_join
from factorloom.operators.latest import latest_per_key
from factorloom.operators.metrics import evaluate
from factorloom.operators.prices import MONTH_KEY, QUOTE_ORDER, month_end_prices
from factorloom.operators.returns import incremental_drawdown
from factorloom.operators.run_logs import parse_score_lines
from factorloom.operators.spending import user_activity
from factorloom.sources import files
from factorloom.sources.keyed_table import KeyedTable
from factorloom.streaming.live_table import (
    LiveTable,
    build_summary_table,
    build_upsert_table,
)


def live_forecast_scores(forecasts: DataFrame, folder: str) -> LiveTable:
    """Maintain ``msfe``, ``r2cs`` and ``biascs`` per model and date. Corrections replace earlier forecasts.

    Each micro-batch reads stored forecasts only for the dates it affects.
    """
    spark = forecasts.sparkSession
    forecasts_table = KeyedTable(
        spark,
        files.join_child_path(folder, "current_forecasts"),
        "model_id bigint, trade_date date, instrument string, forecast_id bigint, y_true double, y_pred double",
        keys=["trade_date", "model_id", "instrument"],
        version=["forecast_id"],
    )
    scores_table = KeyedTable(
        spark,
        files.join_child_path(folder, "scores"),
        "model_id bigint, trade_date date, n_rows bigint, msfe double, r2cs double, biascs double",
        keys=["trade_date", "model_id"],
    )
    deduplicate = partial(latest_forecasts, values=["y_true", "y_pred"])

    def recompute_scores(batch_df: DataFrame) -> DataFrame:
        affected_forecasts = forecasts_table.read_matching(
            batch_df.select(*scores_table.keys)
        )
        return evaluate(
            affected_forecasts, metric="all", by=CROSS_SECTION, missing="drop"
        )

    live_table = build_summary_table(
        forecasts, folder, forecasts_table, deduplicate, scores_table, recompute_scores
    )
    return replace(live_table, read=lambda: scores_table.read().where("n_rows > 0"))


def live_drawdowns(returns: DataFrame, folder: str) -> LiveTable:
    """Maintain wealth and drawdown per strategy.

    New periods update the stored wealth and peak incrementally. A strategy's history is reread only for
    a late or restated period, which invalidates all subsequent results.
    """
    spark = returns.sparkSession
    returns_table = KeyedTable(
        spark,
        files.join_child_path(folder, "current_returns"),
        "strategy_id bigint, period_end date, entry_id bigint, ret double",
        keys=["strategy_id", "period_end"],
        version=["entry_id"],
    )
    strategies_table = KeyedTable(
        spark,
        files.join_child_path(folder, "strategies"),
        "strategy_id bigint, n_periods bigint, last_period date, wealth double, drawdown double, "
        "max_drawdown double, peak double, last_seen date",
        keys=["strategy_id"],
    )
    deduplicate = partial(
        latest_per_key, keys=returns_table.keys, version=returns_table.version
    )

    def compute_drawdowns(batch_df: DataFrame) -> DataFrame:
        first_periods = batch_df.groupBy("strategy_id").agg(
            F.min("period_end").alias("start")
        )
        prior_states = strategies_table.read_matching(
            first_periods.select("strategy_id")
        ).selectExpr("strategy_id", "struct(*) AS before")
        is_revised = F.expr("coalesce(start <= before.last_seen, false)")
        states = Lookup.of(
            first_periods.join(prior_states, "strategy_id", "left"),
            any_revised=F.bool_or(is_revised),
        )
        periods = lookup_join(
            batch_df, states.where(~is_revised), strategies_table.keys, "inner"
        )
        if states.measured["any_revised"]:
            histories = returns_table.read_matching(
                states.table.where(is_revised).select("strategy_id")
            )
            periods = periods.unionByName(histories, allowMissingColumns=True)
        return incremental_drawdown(
            periods, strategies_table.keys, "period_end", "ret", "before"
        )

    live_table = build_summary_table(
        returns, folder, returns_table, deduplicate, strategies_table, compute_drawdowns
    )
    return replace(
        live_table,
        read=lambda: strategies_table.read()
        .where("n_periods > 0")
        .drop("peak", "last_seen"),
    )


def live_month_end_prices(quotes: DataFrame, folder: str) -> LiveTable:
    """Maintain the latest valid quote per instrument and month, using versioned upserts instead of streaming state."""
    prices_table = KeyedTable(
        quotes.sparkSession,
        files.join_child_path(folder, "month_end_prices"),
        "instrument string, month_end date, quote_id bigint, quote_date date, close_price double",
        keys=MONTH_KEY,
        version=QUOTE_ORDER,
    )
    return build_upsert_table(quotes, folder, prices_table, month_end_prices)


def live_user_activity(purchases: DataFrame, folder: str) -> LiveTable:
    """Maintain each user's first and last purchase time, purchase count and spend. Duplicate payments count once."""
    users_table = KeyedTable(
        purchases.sparkSession,
        files.join_child_path(folder, "users"),
        "user_id bigint, first_purchase_at timestamp_ntz, last_purchase_at timestamp_ntz, "
        "frequency bigint, spend_cents bigint",
        keys=["user_id"],
    )
    return build_upsert_table(user_activity(purchases), folder, users_table)


def live_daily_run_scores(lines: DataFrame, folder: str) -> LiveTable:
    """Maintain the score line count, mean accuracy and best F1 per log date and split."""
    daily_scores_table = KeyedTable(
        lines.sparkSession,
        files.join_child_path(folder, "daily_scores"),
        "log_date date, split string, n_lines bigint, mean_acc double, best_f1 double, best_file string",
        keys=["log_date", "split"],
    )
    summary = (
        parse_score_lines(lines)
        .groupBy(F.to_date("logged_at").alias("log_date"), "split")
        .agg(
            F.count("*").alias("n_lines"),
            F.avg("acc").alias("mean_acc"),
            F.max("f1").alias("best_f1"),
            F.min(F.struct(-F.col("f1"), "log_file"))["log_file"].alias("best_file"),
        )
    )
    return build_upsert_table(summary, folder, daily_scores_table)
