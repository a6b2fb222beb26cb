-- Each model's scores over all its rows, strictly and with incomplete rows dropped.
WITH usable AS (
    SELECT * FROM forecasts WHERE isfinite(y_true) AND isfinite(y_pred)
),
centred AS (
    SELECT *,
        if(min(y_true) OVER g = max(y_true) OVER g, 0, y_true - avg(y_true) OVER g) AS a,
        if(min(y_pred) OVER g = max(y_pred) OVER g, 0, y_pred - avg(y_pred) OVER g) AS b
    FROM usable WINDOW g AS (PARTITION BY model_id)
),
scores AS (
    SELECT model_id, count(*) AS n_rows,
        avg((a - b) ^ 2) AS msfe,
        1 - sum((a - b) ^ 2) / nullif(sum(a * a), 0) AS r2cs,
        sum(a * b) / nullif(sum(b * b), 0) AS biascs
    FROM centred GROUP BY model_id
),
models AS (
    SELECT model_id, count(*) AS n_rows FROM forecasts GROUP BY model_id
)
SELECT model_id, 'strict' AS missing_mode, n_rows, msfe, r2cs, biascs
FROM models LEFT JOIN scores USING (model_id, n_rows)
UNION ALL
SELECT model_id, 'drop', coalesce(scores.n_rows, 0), msfe, r2cs, biascs
FROM models LEFT JOIN scores USING (model_id)
