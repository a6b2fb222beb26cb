-- Truth and forecast minus their means within the model and date.
WITH usable AS (
    SELECT DISTINCT * FROM forecasts WHERE trade_date IS NOT NULL AND isfinite(y_true) AND isfinite(y_pred)
),
centred AS (
    SELECT *,
        if(min(y_true) OVER g = max(y_true) OVER g, 0, y_true - avg(y_true) OVER g) AS a,
        if(min(y_pred) OVER g = max(y_pred) OVER g, 0, y_pred - avg(y_pred) OVER g) AS b
    FROM usable WINDOW g AS (PARTITION BY model_id, trade_date)
)
SELECT forecast_id, model_id, trade_date, a AS true_demeaned, b AS pred_demeaned FROM centred
