-- Every factor clipped to its own 10th and 90th percentile.
WITH cells AS (
    SELECT * FROM factor_panel UNPIVOT INCLUDE NULLS (x FOR factor IN (
        turnover_rel_vol, pb_ratio, pcf_ratio, pe_ratio, ps_ratio, pct_change, net_profit_growth, roe,
        op_profit_growth, revenue_growth, swing_index, equity_ratio, cash_recovery, volume_vol, volume,
        amplitude, turnover, market_value))
),
fitted_on AS (
    SELECT factor, CASE WHEN isfinite(x) THEN x END AS x FROM cells
),
bounds AS (
    SELECT factor, count(x) AS n_values,
        quantile_cont(x, 0.1) AS lower_bound, quantile_cont(x, 0.9) AS upper_bound
    FROM fitted_on GROUP BY factor
),
clipped AS (
    SELECT *,
        CASE WHEN isnan(x) THEN NULL WHEN x < lower_bound THEN lower_bound
            WHEN x > upper_bound THEN upper_bound ELSE x END AS v
    FROM cells LEFT JOIN bounds USING (factor)
)
SELECT * FROM (SELECT row_id, factor, v FROM clipped) PIVOT (first(v) FOR factor IN (
    'turnover_rel_vol', 'pb_ratio', 'pcf_ratio', 'pe_ratio', 'ps_ratio', 'pct_change',
    'net_profit_growth', 'roe', 'op_profit_growth', 'revenue_growth', 'swing_index', 'equity_ratio',
    'cash_recovery', 'volume_vol', 'volume', 'amplitude', 'turnover', 'market_value'))
