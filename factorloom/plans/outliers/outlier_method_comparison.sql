-- Where each split's values lie relative to the train bounds of the three methods.
WITH labelled AS (
    SELECT *,
        CASE WHEN year(trade_date) < 2018 THEN 'train' WHEN year(trade_date) < 2020 THEN 'valid'
            WHEN year(trade_date) < 2022 THEN 'test' END AS split
    FROM factor_panel
),
cells AS (
    SELECT * FROM labelled UNPIVOT INCLUDE NULLS (x FOR factor IN (
        turnover_rel_vol, pb_ratio, pcf_ratio, pe_ratio, ps_ratio, pct_change, net_profit_growth, roe,
        op_profit_growth, revenue_growth, swing_index, equity_ratio, cash_recovery, volume_vol, volume,
        amplitude, turnover, market_value))
),
fitted_on AS (
    SELECT factor, CASE WHEN isfinite(x) THEN x END AS x FROM cells WHERE split = 'train'
),
medians AS (
    SELECT factor, median(x) AS centre FROM fitted_on GROUP BY factor
),
by_mad AS (
    SELECT factor, count(x) AS n_values, centre, median(abs(x - centre)) AS mad,
        centre - 5 * mad AS lower_bound, centre + 5 * mad AS upper_bound
    FROM fitted_on JOIN medians USING (factor) GROUP BY factor, centre
),
by_sigma AS (
    SELECT factor, count(x) AS n_values, avg(x) AS centre, stddev_samp(x) AS sigma,
        centre - 3 * sigma AS lower_bound, centre + 3 * sigma AS upper_bound
    FROM fitted_on GROUP BY factor
),
by_percentile AS (
    SELECT factor, count(x) AS n_values,
        quantile_cont(x, 0.1) AS lower_bound, quantile_cont(x, 0.9) AS upper_bound
    FROM fitted_on GROUP BY factor
),
bounds AS (
    SELECT 'MAD' AS method, * FROM by_mad
    UNION ALL BY NAME SELECT 'Sigma' AS method, * FROM by_sigma
    UNION ALL BY NAME SELECT 'Percentile' AS method, * FROM by_percentile
),
placed AS (
    SELECT *,
        abs(x - lower_bound) <= 1e-9 * greatest(1, abs(lower_bound))
            OR abs(x - upper_bound) <= 1e-9 * greatest(1, abs(upper_bound)) AS on_bound
    FROM cells JOIN bounds USING (factor)
    WHERE isfinite(x) AND split IS NOT NULL AND n_values >= 2
)
SELECT method, factor, split, lower_bound, upper_bound,
    count(*) FILTER (x < lower_bound AND NOT on_bound) AS n_below,
    count(*) FILTER (x > upper_bound AND NOT on_bound) AS n_above,
    count(*) FILTER (x > lower_bound AND x < upper_bound AND NOT on_bound) AS n_inside,
    count(*) FILTER (on_bound) AS n_on_bound,
    avg(least(greatest(x, lower_bound), upper_bound)) AS clipped_mean
FROM placed GROUP BY ALL
