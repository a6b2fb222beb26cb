-- Each model's weighted scores, averaged over dates and pooled.
WITH usable AS (
    SELECT * FROM forecasts WHERE trade_date IS NOT NULL AND isfinite(y_true) AND isfinite(y_pred)
),
scoped AS (
    SELECT *, 'by_date' AS scope, trade_date AS period FROM usable WHERE isfinite(weight)
    UNION ALL SELECT *, 'pooled', NULL FROM usable WHERE isfinite(weight)
),
centred AS (
    SELECT *,
        if(min(y_true) OVER g = max(y_true) OVER g, 0, y_true - avg(y_true) OVER g) AS a,
        if(min(y_pred) OVER g = max(y_pred) OVER g, 0, y_pred - avg(y_pred) OVER g) AS b
    FROM scoped WINDOW g AS (PARTITION BY model_id, scope, period)
),
sums AS (
    SELECT model_id, scope, count(*) AS n, sum(weight * (a - b) ^ 2) AS loss,
        sum(weight * a * a) AS aa, sum(weight * a * b) AS ab, sum(weight * b * b) AS bb
    FROM centred GROUP BY model_id, scope, period
)
SELECT model_id, scope, sum(n)::BIGINT AS n_rows, avg(loss / n) AS msfe,
    avg(1 - loss / aa) FILTER (abs(aa) >= 1e-18) AS r2cs, avg(ab / bb) FILTER (abs(bb) >= 1e-18) AS biascs
FROM sums GROUP BY model_id, scope
