-- The 10th and 90th percentile of each factor over every fold's expanding training period.
WITH cells AS (
    SELECT * FROM factor_panel UNPIVOT INCLUDE NULLS (x FOR factor IN (
        turnover_rel_vol, pb_ratio, pcf_ratio, pe_ratio, ps_ratio, pct_change, net_profit_growth, roe,
        op_profit_growth, revenue_growth, swing_index, equity_ratio, cash_recovery, volume_vol, volume,
        amplitude, turnover, market_value))
),
folds AS (
    SELECT *, unnest(range(2012, 2023))::INTEGER AS test_year FROM cells
),
fitted_on AS (
    SELECT test_year, factor, CASE WHEN isfinite(x) AND year(trade_date) < test_year - 2 THEN x END AS x
    FROM folds
)
SELECT test_year, factor, count(x) AS n_values,
    quantile_cont(x, 0.1) AS lower_bound, quantile_cont(x, 0.9) AS upper_bound
FROM fitted_on GROUP BY test_year, factor
