-- The panel's identifiers and factors, with NaN as null.
WITH cells AS (
    SELECT * FROM factor_panel UNPIVOT INCLUDE NULLS (x FOR factor IN (
        turnover_rel_vol, pb_ratio, pcf_ratio, pe_ratio, ps_ratio, pct_change, net_profit_growth, roe,
        op_profit_growth, revenue_growth, swing_index, equity_ratio, cash_recovery, volume_vol, volume,
        amplitude, turnover, market_value))
),
cleaned AS (
    SELECT *, if(isnan(x), NULL, x) AS v FROM cells
)
SELECT * FROM (SELECT row_id, trade_date, instrument, factor, v FROM cleaned) PIVOT (first(v) FOR factor IN (
    'turnover_rel_vol', 'pb_ratio', 'pcf_ratio', 'pe_ratio', 'ps_ratio', 'pct_change',
    'net_profit_growth', 'roe', 'op_profit_growth', 'revenue_growth', 'swing_index', 'equity_ratio',
    'cash_recovery', 'volume_vol', 'volume', 'amplitude', 'turnover', 'market_value'))
