-- The scores of each model and date, null where any value is missing.
WITH usable AS (
    SELECT * FROM forecasts WHERE trade_date IS NOT NULL AND isfinite(y_true) AND isfinite(y_pred)
),
centred AS (
    SELECT *,
        if(min(y_true) OVER g = max(y_true) OVER g, 0, y_true - avg(y_true) OVER g) AS a,
        if(min(y_pred) OVER g = max(y_pred) OVER g, 0, y_pred - avg(y_pred) OVER g) AS b
    FROM usable WINDOW g AS (PARTITION BY model_id, trade_date)
),
scores AS (
    SELECT model_id, trade_date, count(*) AS n_rows,
        avg((a - b) ^ 2) AS msfe,
        1 - sum((a - b) ^ 2) / nullif(sum(a * a), 0) AS r2cs,
        sum(a * b) / nullif(sum(b * b), 0) AS biascs
    FROM centred GROUP BY model_id, trade_date
),
dates AS (
    SELECT model_id, trade_date, count(*) AS n_rows FROM forecasts WHERE trade_date IS NOT NULL GROUP BY ALL
)
SELECT * FROM dates LEFT JOIN scores USING (model_id, trade_date, n_rows)
