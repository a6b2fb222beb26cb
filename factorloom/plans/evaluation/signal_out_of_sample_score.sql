-- Mean per-date scores of last month's clipped price change as a forecast, per split.
WITH labelled AS (
    SELECT *,
        CASE WHEN year(trade_date) < 2018 THEN 'train' WHEN year(trade_date) < 2020 THEN 'valid'
            WHEN year(trade_date) < 2022 THEN 'test' END AS split
    FROM factor_panel
),
cells AS (
    SELECT split, trade_date, ret_1m, 'signal' AS factor, pct_change / 100 AS x
    FROM labelled WHERE isfinite(pct_change) AND split IS NOT NULL
),
fitted_on AS (
    SELECT factor, CASE WHEN isfinite(x) THEN x END AS x FROM cells WHERE split = 'train'
),
medians AS (
    SELECT factor, median(x) AS centre FROM fitted_on GROUP BY factor
),
bounds AS (
    SELECT factor, count(x) AS n_values, centre, median(abs(x - centre)) AS mad,
        centre - 5 * mad AS lower_bound, centre + 5 * mad AS upper_bound
    FROM fitted_on JOIN medians USING (factor) GROUP BY factor, centre
),
clipped AS (
    SELECT *,
        CASE WHEN isnan(x) THEN NULL WHEN x < lower_bound THEN lower_bound
            WHEN x > upper_bound THEN upper_bound ELSE x END AS v
    FROM cells LEFT JOIN bounds USING (factor) WHERE isfinite(ret_1m)
),
centred AS (
    SELECT *,
        if(min(ret_1m) OVER g = max(ret_1m) OVER g, 0, ret_1m - avg(ret_1m) OVER g) AS a,
        if(min(v) OVER g = max(v) OVER g, 0, v - avg(v) OVER g) AS b
    FROM clipped WINDOW g AS (PARTITION BY trade_date)
),
scores AS (
    SELECT split, lower_bound, upper_bound, trade_date, count(*) AS n_rows,
        avg((a - b) ^ 2) AS msfe,
        1 - sum((a - b) ^ 2) / nullif(sum(a * a), 0) AS r2cs,
        sum(a * b) / nullif(sum(b * b), 0) AS biascs
    FROM centred GROUP BY split, lower_bound, upper_bound, trade_date
)
SELECT split, sum(n_rows)::BIGINT AS n_rows, count(*) AS n_dates, lower_bound, upper_bound,
    avg(msfe) AS msfe, avg(r2cs) AS r2cs, avg(biascs) AS biascs
FROM scores GROUP BY split, lower_bound, upper_bound
