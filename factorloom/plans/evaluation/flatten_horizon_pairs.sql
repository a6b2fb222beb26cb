-- Four pairs of truth and forecast per multi-horizon forecast.
WITH current_panel AS (
    SELECT * FROM factor_panel
    QUALIFY row_number() OVER (PARTITION BY trade_date, instrument ORDER BY row_id DESC) = 1
),
pairs AS (
    SELECT vector_id, unnest(['1M', '3M', '5M', '10M']) AS horizon, model_id, trade_date, instrument,
        unnest([ret_1m, ret_3m, ret_5m, ret_10m]) AS y_true,
        unnest([preds[1], preds[2], preds[3], preds[4]]) AS y_pred
    FROM horizon_forecasts LEFT JOIN current_panel USING (trade_date, instrument)
)
SELECT * REPLACE (if(isnan(y_true), NULL, y_true) AS y_true, if(isnan(y_pred), NULL, y_pred) AS y_pred)
FROM pairs
