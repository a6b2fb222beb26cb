-- The 5th and 95th percentile of each factor.
WITH cells AS (
    SELECT * FROM factor_panel UNPIVOT INCLUDE NULLS (x FOR factor IN (
        turnover_rel_vol, pb_ratio, pcf_ratio, pe_ratio, ps_ratio, pct_change, net_profit_growth, roe,
        op_profit_growth, revenue_growth, swing_index, equity_ratio, cash_recovery, volume_vol, volume,
        amplitude, turnover, market_value))
),
fitted_on AS (
    SELECT factor, CASE WHEN isfinite(x) THEN x END AS x FROM cells
)
SELECT factor, count(x) AS n_values,
    quantile_cont(x, 0.05) AS lower_bound, quantile_cont(x, 0.95) AS upper_bound
FROM fitted_on GROUP BY factor
