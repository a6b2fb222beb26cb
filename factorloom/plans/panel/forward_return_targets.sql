-- Month-end prices and the returns to exactly 1, 3, 5 and 10 months later.
WITH monthly AS (
    SELECT instrument, last_day(quote_date) AS month_end, quote_id, quote_date, close_price
    FROM price_quotes WHERE isfinite(close_price) AND close_price > 0
    QUALIFY row_number() OVER (PARTITION BY instrument, month_end ORDER BY quote_date DESC, quote_id DESC) = 1
),
pairs AS (
    SELECT instrument, here.month_end, here.close_price, later.close_price / here.close_price - 1 AS change,
        date_diff('month', here.month_end, later.month_end) AS months
    FROM monthly AS here JOIN monthly AS later USING (instrument)
)
SELECT instrument, month_end, close_price,
    max(change) FILTER (months = 1) AS fwd_1m,
    max(change) FILTER (months = 3) AS fwd_3m,
    max(change) FILTER (months = 5) AS fwd_5m,
    max(change) FILTER (months = 10) AS fwd_10m
FROM pairs GROUP BY ALL
