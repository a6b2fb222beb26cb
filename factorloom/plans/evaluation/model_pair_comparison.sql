-- The mean per-date difference in msfe of every two models on the stocks they share.
WITH current_forecasts AS (
    SELECT * FROM forecasts WHERE trade_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY model_id, trade_date, instrument ORDER BY forecast_id DESC) = 1
),
errors AS (
    SELECT *, y_true - y_pred AS e FROM current_forecasts WHERE isfinite(y_true) AND isfinite(y_pred)
),
dates AS (
    SELECT a.model_id AS model_a, b.model_id AS model_b, count(*) AS n, var_pop(a.e) - var_pop(b.e) AS d
    FROM errors AS a JOIN errors AS b USING (trade_date, instrument)
    WHERE a.model_id < b.model_id GROUP BY model_a, model_b, trade_date HAVING n >= 2
)
SELECT model_a, model_b, count(*) AS n_dates, sum(n)::BIGINT AS n_shared, avg(d) AS mean_diff,
    stddev_samp(d) / sqrt(count(*)) AS std_error
FROM dates GROUP BY model_a, model_b
