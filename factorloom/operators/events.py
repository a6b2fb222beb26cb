"""Event studies: market-adjusted instrument returns in the weeks around an event."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factorloom.functions.calendar import week_number
from factorloom.functions.numbers import all_finite
from factorloom.operators.latest import latest_per_key
from factorloom.operators.metrics import demean
from factorloom.operators.prices import QUOTE_ORDER
from factorloom.operators.text import NEUTRAL, SENTIMENTS
from factorloom.runtime import checkpoint

WEEK_KEY = ["instrument", "week"]


def weekly_returns(quotes: DataFrame) -> DataFrame:
    """Compute week-over-week returns (``ret``) from each week's last valid close. Returns never span missing weeks."""
    valid_quotes = quotes.where(all_finite("close_price") & (F.col("close_price") > 0))
    weekly = valid_quotes.select(
        "instrument",
        week_number("quote_date").alias("week"),
        *QUOTE_ORDER,
        "close_price"
    )
    previous_week_window = (
        Window.partitionBy("instrument").orderBy("week").rangeBetween(-1, -1)
    )
    ret = F.col("close_price") / F.first("close_price").over(previous_week_window) - 1
    return (
        latest_per_key(weekly, WEEK_KEY, QUOTE_ORDER)
        .select(*WEEK_KEY, ret.alias("ret"))
        .where("ret IS NOT NULL")
    )


def weekly_tones(news: DataFrame) -> DataFrame:
    """Compute the net sentiment (``tone``) for each instrument and ``week`` with labelled sentences."""
    labelled = news.where(F.col("label").isin(*SENTIMENTS)).dropna(
        subset=["instrument", "published_at"]
    )
    net_sentiment = F.sum(F.col("label") - NEUTRAL)
    tone = (
        F.when(net_sentiment > 0, "positive")
        .when(net_sentiment < 0, "negative")
        .otherwise("neutral")
    )
    return labelled.groupBy(
        "instrument", week_number("published_at").alias("week")
    ).agg(tone.alias("tone"))


def event_study(
    events: DataFrame, returns: DataFrame, event_type: str, weeks: int
) -> DataFrame:
    """Compute mean and cumulative abnormal returns per ``event_type`` and ``week_offset``.

    Abnormal returns are relative to the week's mean return. Both inputs have at most one row per
    instrument and week, so the join keys are not skewed.
    """
    abnormal_returns = demean(checkpoint(returns), {"ret": "abnormal"}, ["week"])
    event_weeks = events.withColumn(
        "week_offset", F.explode(F.sequence(F.lit(-weeks), F.lit(weeks)))
    )
    cumulative_window = Window.partitionBy(event_type).orderBy("week_offset")
    return (
        event_weeks.withColumn("week", F.col("week") + F.col("week_offset"))
        .join(abnormal_returns, WEEK_KEY)
        .groupBy(event_type, "week_offset")
        .agg(F.count("*").alias("n_events"), F.avg("abnormal").alias("mean_abnormal"))
        .withColumn(
            "cumulative_abnormal", F.sum("mean_abnormal").over(cumulative_window)
        )
    )
