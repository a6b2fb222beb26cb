-- Each model's mean per-date scores, strictly and with incomplete rows dropped.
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
models AS (
    SELECT model_id, count(*) AS all_rows, count(DISTINCT trade_date) AS all_dates FROM forecasts GROUP BY ALL
)
SELECT model_id, 'drop' AS missing_mode, coalesce(sum(n_rows), 0)::BIGINT AS n_rows,
    count(trade_date) AS n_dates, avg(msfe) AS msfe, avg(r2cs) AS r2cs, avg(biascs) AS biascs
FROM models LEFT JOIN scores USING (model_id) GROUP BY model_id
UNION ALL
SELECT model_id, 'strict', all_rows, all_dates,
    if(sum(n_rows) = all_rows AND count(msfe) = all_dates, avg(msfe), NULL),
    if(sum(n_rows) = all_rows AND count(r2cs) = all_dates, avg(r2cs), NULL),
    if(sum(n_rows) = all_rows AND count(biascs) = all_dates, avg(biascs), NULL)
FROM models LEFT JOIN scores USING (model_id) GROUP BY model_id, all_rows, all_dates
