-- Each model's best-rated fifth measured against the value-weighted market.
WITH current_forecasts AS (
    SELECT * FROM forecasts WHERE trade_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY model_id, trade_date, instrument ORDER BY forecast_id DESC) = 1
),
holdings AS (
    SELECT * FROM current_forecasts WHERE isfinite(y_true) AND isfinite(y_pred)
    QUALIFY row_number() OVER (PARTITION BY model_id, trade_date ORDER BY y_pred DESC, instrument)
        <= ceil(count(*) OVER (PARTITION BY model_id, trade_date) / 5)
),
portfolio AS (
    SELECT model_id, trade_date, avg(y_true) AS r FROM holdings GROUP BY ALL
),
current_panel AS (
    SELECT * FROM factor_panel
    QUALIFY row_number() OVER (PARTITION BY trade_date, instrument ORDER BY row_id DESC) = 1
),
market AS (
    SELECT trade_date, sum(market_value * ret_1m) / sum(market_value) AS m
    FROM current_panel WHERE isfinite(ret_1m) AND isfinite(market_value) AND market_value > 0 GROUP BY ALL
)
SELECT model_id, count(m) AS n_periods, count(*) - count(m) AS n_unmatched, 12 * avg(r - m) AS excess_return,
    CASE WHEN min(m) < max(m) THEN covar_pop(r, m) / var_pop(m) END AS beta,
    12 * (avg(r) FILTER (m IS NOT NULL) - beta * avg(m)) AS alpha, sqrt(12) * stddev_samp(r - m) AS tracking_error,
    excess_return / nullif(tracking_error, 0) AS information_ratio
FROM portfolio LEFT JOIN market USING (trade_date) GROUP BY model_id
