-- Each factor's missing, infinite and zero values per year.
WITH cells AS (
    SELECT * FROM factor_panel UNPIVOT INCLUDE NULLS (x FOR factor IN (
        turnover_rel_vol, pb_ratio, pcf_ratio, pe_ratio, ps_ratio, pct_change, net_profit_growth, roe,
        op_profit_growth, revenue_growth, swing_index, equity_ratio, cash_recovery, volume_vol, volume,
        amplitude, turnover, market_value))
)
SELECT year(trade_date)::INTEGER AS trade_year, factor, count(*) AS n_rows, count(*) - count(x) AS n_null,
    count(*) FILTER (isnan(x)) AS n_nan, count(*) FILTER (isinf(x)) AS n_infinite,
    count(*) FILTER (isfinite(x) AND x = 0) AS n_zero, count(*) FILTER (isfinite(x)) / count(*) AS finite_share
FROM cells GROUP BY ALL
