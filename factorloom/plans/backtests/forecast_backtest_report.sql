-- The six performance indicators of each model's best-rated fifth.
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
    SELECT model_id, trade_date, if(min(y_true) = max(y_true), min(y_true), avg(y_true)) AS ret
    FROM holdings GROUP BY ALL
),
compounded AS (
    SELECT *, product(1 + ret) OVER (PARTITION BY model_id ORDER BY trade_date) AS wealth
    FROM portfolio
),
curve AS (
    SELECT *, greatest(1, max(wealth) OVER (PARTITION BY model_id ORDER BY trade_date)) AS peak,
        wealth / peak - 1 AS drawdown
    FROM compounded
)
SELECT model_id, count(*) AS n_periods, arg_max(wealth, trade_date) - 1 AS cumulative_return,
    if(count(*) > 1 AND min(ret) = max(ret), 0, stddev_samp(ret)) * sqrt(12) AS volatility,
    12 * avg(ret) / nullif(volatility, 0) AS sharpe,
    min(drawdown) AS max_drawdown,
    sqrt(12) * avg(ret) / nullif(sqrt(avg(least(ret, 0) ^ 2)), 0) AS sortino,
    sum(greatest(ret, 0)) / nullif(sum(greatest(-ret, 0)), 0) AS omega
FROM curve GROUP BY model_id
