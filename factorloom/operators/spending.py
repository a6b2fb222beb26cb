"""Recency, frequency and monetary (RFM) features computed from users' card payments."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factorloom.operators.groups import lookup_join, with_group_aggregates
from factorloom.operators.latest import deduplicate
from factorloom.operators.quantiles import assign_bins, cut_points
from factorloom.runtime import checkpoint

RFM_MEASURES = ("recency_days", "frequency", "spend_cents")


def filter_valid_purchases(purchases: DataFrame) -> DataFrame:
    """Return positive payments by known users, deduplicated by ``purchase_id``. Excludes guests and refunds."""
    valid_purchases = purchases.where(
        F.col("user_id").isNotNull() & (F.col("amount_cents") > 0)
    )
    return deduplicate(valid_purchases, ["purchase_id"])


def user_activity(purchases: DataFrame) -> DataFrame:
    """Return each user's first and last purchase time, purchase count and total spend. Supports streaming input."""
    return (
        filter_valid_purchases(purchases)
        .groupBy("user_id")
        .agg(
            F.min("purchased_at").alias("first_purchase_at"),
            F.max("purchased_at").alias("last_purchase_at"),
            F.count("*").alias("frequency"),
            F.sum("amount_cents").alias("spend_cents"),
        )
    )


def user_rfm_measures(purchases: DataFrame) -> DataFrame:
    """Compute the ``RFM_MEASURES`` per user. Recency is measured in days up to the latest purchase across all users."""
    users = checkpoint(user_activity(purchases).drop("first_purchase_at"))
    last_purchase_date = F.to_date("last_purchase_at")
    users = with_group_aggregates(users, [], latest_day=F.max(last_purchase_date))
    recency = F.datediff("latest_day", last_purchase_date)
    return users.withColumn("recency_days", recency).select("user_id", *RFM_MEASURES)


def with_rfm_scores(users: DataFrame, n_bins: int = 5) -> DataFrame:
    """Score each of ``user_rfm_measures`` by quantile, 1 to ``n_bins``, and concatenate the scores into ``segment``."""
    score_inputs = {
        "r_score": -F.col("recency_days"),
        "f_score": F.col("frequency"),
        "m_score": F.col("spend_cents"),
    }
    unbinned = users.withColumns(score_inputs)
    score_cols = list(score_inputs)
    scored = assign_bins(
        unbinned, cut_points(unbinned, score_cols, n_bins), score_cols, n_bins
    )
    return scored.withColumn("segment", F.concat_ws("", *score_cols))


def with_prior_spending(
    events: DataFrame, date_col: str, purchases: DataFrame, days: int = 180
) -> DataFrame:
    """Add point-in-time RFM features for ``user_id``, using only purchases before each event's date.

    ``recency_days`` has an unbounded lookback; frequency and spend cover the previous ``days`` days. To
    avoid a range join, payments and events are unioned into one row per user and day. This bounds each
    window partition by the number of calendar days, even for the most active users.
    """
    events = events.withColumn("_day", F.unix_date(F.to_date(date_col)))
    payments = filter_valid_purchases(purchases).select(
        "user_id", F.unix_date(F.to_date("purchased_at")).alias("_day"), "amount_cents"
    )
    daily_activity = (
        payments.unionByName(events.select("user_id", "_day"), allowMissingColumns=True)
        .groupBy("user_id", "_day")
        .agg(
            F.count("amount_cents").alias("payments"),
            F.sum("amount_cents").alias("cents"),
            F.bool_or(F.isnull("amount_cents")).alias("has_event"),
        )
    )
    window = Window.partitionBy("user_id").orderBy("_day")
    history_window = window.rangeBetween(Window.unboundedPreceding, -1)
    lookback_window = window.rangeBetween(-days, -1)
    last_payment_day = F.max(F.when(F.col("payments") > 0, F.col("_day"))).over(
        history_window
    )
    features = {
        "recency_days": F.col("_day") - last_payment_day,
        f"frequency_{days}d": F.coalesce(
            F.sum("payments").over(lookback_window), F.lit(0)
        ),
        f"spend_cents_{days}d": F.coalesce(
            F.sum("cents").over(lookback_window), F.lit(0)
        ),
    }
    event_features = (
        daily_activity.withColumns(features)
        .where("has_event")
        .select("user_id", "_day", *features)
    )
    return lookup_join(events, event_features, ["user_id", "_day"]).drop("_day")
