-- Each instrument's repeated dates, conflicting dates and missing months.
WITH versions AS (
    SELECT instrument, trade_date, industry,
        [if(isnan(x), NULL, x + 0)
            FOR x IN [*COLUMNS(* EXCLUDE (row_id, trade_date, instrument, industry))]] AS numbers,
        count(*) AS copies
    FROM factor_panel GROUP BY ALL
),
dates AS (
    SELECT instrument, trade_date, sum(copies) AS copies, count(*) AS n_versions FROM versions GROUP BY ALL
)
SELECT instrument, min(trade_date) AS first_date, max(trade_date) AS last_date, sum(copies)::BIGINT AS n_rows,
    count(*) AS n_dates, count(*) FILTER (copies > 1) AS n_repeated,
    count(*) FILTER (n_versions > 1) AS n_conflicting,
    date_diff('month', first_date, last_date) + 1 - count(DISTINCT last_day(trade_date)) AS n_gap_months
FROM dates GROUP BY instrument
