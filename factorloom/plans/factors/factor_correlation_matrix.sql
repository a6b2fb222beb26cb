-- The correlation of every two factors over the rows where both are finite.
WITH cells AS (
    SELECT * FROM factor_panel UNPIVOT INCLUDE NULLS (x FOR factor IN (
        turnover_rel_vol, pb_ratio, pcf_ratio, pe_ratio, ps_ratio, pct_change, net_profit_growth, roe,
        op_profit_growth, revenue_growth, swing_index, equity_ratio, cash_recovery, volume_vol, volume,
        amplitude, turnover, market_value))
),
pairs AS (
    SELECT a.factor AS factor_a, b.factor AS factor_b,
        CASE WHEN isfinite(a.x) AND isfinite(b.x) THEN a.x END AS u, if(u IS NULL, NULL, b.x) AS v
    FROM cells AS a JOIN cells AS b USING (row_id) WHERE a.factor < b.factor
)
SELECT factor_a, factor_b, count(u) AS n_rows,
    CASE WHEN min(u) < max(u) AND min(v) < max(v) THEN corr(u, v) END AS correlation
FROM pairs GROUP BY factor_a, factor_b
