-- The rows of the three splits, clipped with median-deviation bounds of the train years.
WITH labelled AS (
    SELECT * REPLACE (if(isnan(ret_1m), NULL, ret_1m) AS ret_1m),
        CASE WHEN year(trade_date) < 2018 THEN 'train' WHEN year(trade_date) < 2020 THEN 'valid'
            WHEN year(trade_date) < 2022 THEN 'test' END AS split
    FROM factor_panel WHERE year(trade_date) < 2022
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
bounds AS (
    SELECT factor, count(x) AS n_values, centre, median(abs(x - centre)) AS mad,
        centre - 5 * mad AS lower_bound, centre + 5 * mad AS upper_bound
    FROM fitted_on JOIN medians USING (factor) GROUP BY factor, centre
),
clipped AS (
    SELECT *,
        CASE WHEN isnan(x) THEN NULL WHEN x < lower_bound THEN lower_bound
            WHEN x > upper_bound THEN upper_bound ELSE x END AS v
    FROM cells LEFT JOIN bounds USING (factor)
)
SELECT * FROM (SELECT row_id, split, trade_date, instrument, ret_1m, factor, v FROM clipped)
PIVOT (first(v) FOR factor IN (
    'turnover_rel_vol', 'pb_ratio', 'pcf_ratio', 'pe_ratio', 'ps_ratio', 'pct_change',
    'net_profit_growth', 'roe', 'op_profit_growth', 'revenue_growth', 'swing_index', 'equity_ratio',
    'cash_recovery', 'volume_vol', 'volume', 'amplitude', 'turnover', 'market_value'))
