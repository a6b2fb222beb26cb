-- Each model's scores per industry, on values demeaned within the date.
WITH usable AS (
    SELECT * FROM forecasts WHERE trade_date IS NOT NULL AND isfinite(y_true) AND isfinite(y_pred)
),
centred AS (
    SELECT *,
        if(min(y_true) OVER g = max(y_true) OVER g, 0, y_true - avg(y_true) OVER g) AS a,
        if(min(y_pred) OVER g = max(y_pred) OVER g, 0, y_pred - avg(y_pred) OVER g) AS b
    FROM usable WINDOW g AS (PARTITION BY model_id, trade_date)
),
current_panel AS (
    SELECT * FROM factor_panel
    QUALIFY row_number() OVER (PARTITION BY trade_date, instrument ORDER BY row_id DESC) = 1
),
matched AS (
    SELECT model_id, coalesce(industry, 'unknown') AS industry, a, b
    FROM centred LEFT JOIN current_panel USING (trade_date, instrument)
)
SELECT model_id, industry, count(*) AS n_rows,
    avg((a - b) ^ 2) AS msfe,
    1 - sum((a - b) ^ 2) / if(sum(a * a) < 1e-18, NULL, sum(a * a)) AS r2cs,
    sum(a * b) / if(sum(b * b) < 1e-18, NULL, sum(b * b)) AS biascs
FROM matched GROUP BY model_id, industry
