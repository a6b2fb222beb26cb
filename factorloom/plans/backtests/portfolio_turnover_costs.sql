-- What each model's best-rated fifth buys and sells from date to date, and its returns after costs.
WITH current_forecasts AS (
    SELECT * FROM forecasts WHERE trade_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY model_id, trade_date, instrument ORDER BY forecast_id DESC) = 1
),
holdings AS (
    SELECT * FROM current_forecasts WHERE isfinite(y_true) AND isfinite(y_pred)
    QUALIFY row_number() OVER (PARTITION BY model_id, trade_date ORDER BY y_pred DESC, instrument)
        <= ceil(count(*) OVER (PARTITION BY model_id, trade_date) / 5)
),
weights AS (
    SELECT model_id, trade_date, instrument, y_true, 1 / count(*) OVER (PARTITION BY model_id, trade_date) AS share,
        dense_rank() OVER (PARTITION BY model_id ORDER BY trade_date) AS turn
    FROM holdings
),
earlier AS (SELECT model_id, instrument, turn + 1 AS turn, share AS share_before FROM weights),
dates AS (
    SELECT model_id, max(trade_date) AS trade_date, count(share) AS n_holdings,
        count(*) - count(share_before) AS n_bought, count(*) - count(share) AS n_sold,
        sum(greatest(coalesce(share, 0) - coalesce(share_before, 0), 0)) AS turnover,
        avg(y_true) AS gross_return, gross_return - 0.002 * turnover AS net_return
    FROM weights FULL JOIN earlier USING (model_id, instrument, turn)
    GROUP BY model_id, turn HAVING count(share) > 0
)
SELECT *, product(1 + net_return) OVER (PARTITION BY model_id ORDER BY trade_date) AS net_wealth FROM dates
