-- What each model's three periods hold of the panel.
WITH settings AS (
    SELECT model_id, test_start_year AS y, greatest(coalesce(valid_year_span, 0), 0) AS v,
        coalesce(test_year_span, 2) AS t,
        if(coalesce(train_year_span, 0) = 0, 100000, least(train_year_span, 16)) AS r
    FROM model_specs
),
periods AS (
    SELECT model_id, 'train' AS split, y - v - r AS first_year, y - v AS end_year FROM settings
    UNION ALL SELECT model_id, 'valid', y - v, y FROM settings
    UNION ALL SELECT model_id, 'test', y, y + t FROM settings
)
SELECT model_id, split, count(row_id) AS n_rows, count(DISTINCT trade_date) AS n_dates,
    count(DISTINCT instrument) AS n_instruments, min(trade_date) AS first_date, max(trade_date) AS last_date
FROM periods LEFT JOIN factor_panel ON year(trade_date) >= first_year AND year(trade_date) < end_year
GROUP BY model_id, split
