-- Each model's pooled scores per horizon and over all horizons.
WITH current_panel AS (
    SELECT * FROM factor_panel
    QUALIFY row_number() OVER (PARTITION BY trade_date, instrument ORDER BY row_id DESC) = 1
),
pairs AS (
    SELECT vector_id, unnest(['1M', '3M', '5M', '10M']) AS horizon, model_id, trade_date, instrument,
        unnest([ret_1m, ret_3m, ret_5m, ret_10m]) AS y_true,
        unnest([preds[1], preds[2], preds[3], preds[4]]) AS y_pred
    FROM horizon_forecasts LEFT JOIN current_panel USING (trade_date, instrument)
),
pools AS (
    SELECT model_id, unnest([horizon, 'all']) AS horizon, y_true, y_pred
    FROM pairs WHERE isfinite(y_true) AND isfinite(y_pred)
),
centred AS (
    SELECT *,
        if(min(y_true) OVER g = max(y_true) OVER g, 0, y_true - avg(y_true) OVER g) AS a,
        if(min(y_pred) OVER g = max(y_pred) OVER g, 0, y_pred - avg(y_pred) OVER g) AS b
    FROM pools WINDOW g AS (PARTITION BY model_id, horizon)
)
SELECT model_id, horizon, count(*) AS n_pairs,
    avg((a - b) ^ 2) AS msfe,
    1 - sum((a - b) ^ 2) / nullif(sum(a * a), 0) AS r2cs,
    sum(a * b) / nullif(sum(b * b), 0) AS biascs
FROM centred GROUP BY model_id, horizon
