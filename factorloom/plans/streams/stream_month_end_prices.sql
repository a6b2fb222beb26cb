-- Each instrument's last usable quote of every month.
SELECT instrument, last_day(quote_date) AS month_end, quote_id, quote_date, close_price
FROM price_quotes WHERE isfinite(close_price) AND close_price > 0
QUALIFY row_number() OVER (PARTITION BY instrument, month_end ORDER BY quote_date DESC, quote_id DESC) = 1
