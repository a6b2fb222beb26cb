-- Next month's return of the five portfolios that each factor forms on each date.
WITH current_panel AS (
    SELECT * FROM factor_panel
    QUALIFY row_number() OVER (PARTITION BY trade_date, instrument ORDER BY row_id DESC) = 1
),
sized AS (
    SELECT *, if(isfinite(market_value) AND market_value > 0, market_value, NULL) AS w FROM current_panel
),
cells AS (
    SELECT * FROM sized UNPIVOT INCLUDE NULLS (x FOR factor IN (
        turnover_rel_vol, pb_ratio, pcf_ratio, pe_ratio, ps_ratio, pct_change, net_profit_growth, roe,
        op_profit_growth, revenue_growth, swing_index, equity_ratio, cash_recovery, volume_vol, volume,
        amplitude, turnover, market_value))
),
placed AS (
    SELECT *, 1 + 5 * (rank() OVER (g ORDER BY x) - 1) // count(*) OVER g AS quintile
    FROM cells WHERE isfinite(x) AND isfinite(ret_1m) WINDOW g AS (PARTITION BY factor, trade_date)
)
SELECT factor, trade_date, quintile::INTEGER AS quintile, count(*) AS n_stocks, avg(ret_1m) AS equal_return,
    sum(w * ret_1m) / sum(w) AS weighted_return
FROM placed GROUP BY ALL
