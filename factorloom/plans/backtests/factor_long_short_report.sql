-- The six performance indicators of each factor's top quintile less its bottom one.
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
),
spreads AS (
    SELECT factor, trade_date, avg(ret_1m) FILTER (quintile = 5) - avg(ret_1m) FILTER (quintile = 1) AS ret
    FROM placed GROUP BY ALL
),
compounded AS (
    SELECT *, product(1 + ret) OVER (PARTITION BY factor ORDER BY trade_date) AS wealth
    FROM spreads WHERE ret IS NOT NULL
),
curve AS (
    SELECT *, greatest(1, max(wealth) OVER (PARTITION BY factor ORDER BY trade_date)) AS peak,
        wealth / peak - 1 AS drawdown
    FROM compounded
),
indicators AS (
    SELECT factor, count(*) AS n_periods, arg_max(wealth, trade_date) - 1 AS cumulative_return,
        if(count(*) > 1 AND min(ret) = max(ret), 0, stddev_samp(ret)) * sqrt(12) AS volatility,
        12 * avg(ret) / nullif(volatility, 0) AS sharpe,
        min(drawdown) AS max_drawdown,
        sqrt(12) * avg(ret) / nullif(sqrt(avg(least(ret, 0) ^ 2)), 0) AS sortino,
        sum(greatest(ret, 0)) / nullif(sum(greatest(-ret, 0)), 0) AS omega
    FROM curve GROUP BY factor
)
SELECT * REPLACE (coalesce(n_periods, 0) AS n_periods)
FROM (SELECT DISTINCT factor FROM spreads) LEFT JOIN indicators USING (factor)
