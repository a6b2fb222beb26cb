-- Residuals of every factor on industry and log size within each date.
WITH cells AS (
    SELECT * FROM factor_panel UNPIVOT INCLUDE NULLS (x FOR factor IN (
        turnover_rel_vol, pb_ratio, pcf_ratio, pe_ratio, ps_ratio, pct_change, net_profit_growth, roe,
        op_profit_growth, revenue_growth, swing_index, equity_ratio, cash_recovery, volume_vol, volume,
        amplitude, turnover))
),
used AS (
    SELECT row_id, trade_date, industry, factor,
        CASE WHEN isfinite(x) AND isfinite(market_value) AND market_value > 0 THEN ln(market_value) END AS s,
        if(s IS NULL, NULL, x) AS y
    FROM cells
),
centred AS (
    SELECT *,
        if(min(y) OVER g = max(y) OVER g, 0, y - avg(y) OVER g) AS a,
        if(min(s) OVER g = max(s) OVER g, 0, s - avg(s) OVER g) AS b
    FROM used WINDOW g AS (PARTITION BY trade_date, factor, industry)
),
residuals AS (
    SELECT *, if(s IS NULL, NULL, a - b * coalesce(sum(a * b) OVER g / nullif(sum(b * b) OVER g, 0), 0)) AS v
    FROM centred WINDOW g AS (PARTITION BY trade_date, factor)
)
SELECT * FROM (SELECT row_id, factor, v FROM residuals) PIVOT (first(v) FOR factor IN (
    'turnover_rel_vol', 'pb_ratio', 'pcf_ratio', 'pe_ratio', 'ps_ratio', 'pct_change',
    'net_profit_growth', 'roe', 'op_profit_growth', 'revenue_growth', 'swing_index', 'equity_ratio',
    'cash_recovery', 'volume_vol', 'volume', 'amplitude', 'turnover'))
