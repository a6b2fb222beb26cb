-- Each model's validation and test msfe under its own split, and its rank among its rivals.
WITH usable AS (
    SELECT * FROM forecasts WHERE trade_date IS NOT NULL AND isfinite(y_true) AND isfinite(y_pred)
),
dates AS (
    SELECT model_id, year(trade_date) AS y, var_pop(y_true - y_pred) AS msfe
    FROM usable GROUP BY model_id, trade_date
),
errors AS (
    SELECT model_id, test_start_year,
        avg(msfe) FILTER (test_start_year - y BETWEEN 1 AND valid_year_span) AS valid_msfe,
        avg(msfe) FILTER (y - test_start_year + 1 BETWEEN 1 AND coalesce(test_year_span, 2)) AS test_msfe
    FROM model_specs LEFT JOIN dates USING (model_id) GROUP BY model_id, test_start_year
)
SELECT *, if(valid_msfe IS NULL, NULL, row_number() OVER rivals)::INTEGER AS valid_rank
FROM errors
WINDOW rivals AS (PARTITION BY test_start_year ORDER BY round(valid_msfe, 12) NULLS LAST, model_id)
