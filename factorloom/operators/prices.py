"""Monthly prices and the forward returns that serve as training targets."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factorloom.functions.calendar import month_end, month_number
from factorloom.functions.numbers import all_finite
from factorloom.operators.latest import latest_per_key

HORIZON_MONTHS = (1, 3, 5, 10)
MONTH_KEY = ("instrument", "month_end")
QUOTE_ORDER = ("quote_date", "quote_id")


def month_end_prices(quotes: DataFrame) -> DataFrame:
    """Return the latest quote with a finite, positive price for each instrument and month."""
    valid_quotes = quotes.where(
        all_finite("close_price") & (F.col("close_price") > 0)
    ).select(
        "instrument",
        month_end("quote_date").alias("month_end"),
        "quote_id",
        "quote_date",
        "close_price",
    )
    return latest_per_key(valid_quotes, MONTH_KEY, QUOTE_ORDER)


def with_forward_returns(
    prices: DataFrame,
    horizons: Sequence[int] = HORIZON_MONTHS,
    *,
    instrument: str = "instrument",
    date: str = "month_end",
    price: str = "close_price",
) -> DataFrame:
    """Add the h-month forward return ``fwd_<h>m`` for each horizon. Expects one row per instrument and month.

    The window frame counts calendar months rather than rows, so the return is null if the target month is missing.
    """
    month_window = Window.partitionBy(instrument).orderBy("_month")
    returns = {
        f"fwd_{h}m": F.try_divide(
            F.first(price).over(month_window.rangeBetween(h, h)), price
        )
        - 1
        for h in horizons
    }
    return (
        prices.withColumn("_month", month_number(date))
        .withColumns(returns)
        .drop("_month")
    )
