-- The median over models of each stock's demeaned current forecast.
WITH current_forecasts AS (
    SELECT * FROM forecasts WHERE trade_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY model_id, trade_date, instrument ORDER BY forecast_id DESC) = 1
),
centred AS (
    SELECT *, y_pred - avg(y_pred) OVER (PARTITION BY model_id, trade_date) AS b
    FROM current_forecasts WHERE isfinite(y_pred)
)
SELECT trade_date, instrument, count(*) AS n_models, median(b) AS consensus FROM centred GROUP BY ALL
