-- Each row's part in the yearly folds of five train, two validation and one test year.
WITH folds AS (
    SELECT row_id, trade_date, unnest(range(2012, 2023))::INTEGER AS test_year FROM factor_panel
),
aged AS (
    SELECT *, test_year - year(trade_date) AS years_before FROM folds
)
SELECT test_year, row_id,
    CASE WHEN years_before = 0 THEN 'test' WHEN years_before <= 2 THEN 'valid' ELSE 'train' END AS split,
    years_before IN (1, 3) AND month(trade_date) >= 10 AS leaks
FROM aged WHERE years_before BETWEEN 0 AND 7
