-- Mean and spread of each factor's per-date rank correlation with next month's return.
WITH current_panel AS (
    SELECT * FROM factor_panel
    QUALIFY row_number() OVER (PARTITION BY trade_date, instrument ORDER BY row_id DESC) = 1
),
cells AS (
    SELECT * FROM current_panel UNPIVOT INCLUDE NULLS (x FOR factor IN (
        turnover_rel_vol, pb_ratio, pcf_ratio, pe_ratio, ps_ratio, pct_change, net_profit_growth, roe,
        op_profit_growth, revenue_growth, swing_index, equity_ratio, cash_recovery, volume_vol, volume,
        amplitude, turnover, market_value))
),
ranked AS (
    SELECT factor, trade_date,
        (rank() OVER (g ORDER BY x) - rank() OVER (g ORDER BY x DESC)) / 2 AS factor_rank,
        (rank() OVER (g ORDER BY ret_1m) - rank() OVER (g ORDER BY ret_1m DESC)) / 2 AS return_rank
    FROM cells WHERE isfinite(x) AND isfinite(ret_1m) WINDOW g AS (PARTITION BY factor, trade_date)
),
dates AS (
    SELECT factor, trade_date, corr(factor_rank, return_rank) AS ic
    FROM ranked GROUP BY ALL HAVING max(factor_rank) > 0 AND max(return_rank) > 0
)
SELECT factor, count(ic) AS n_dates, avg(ic) AS mean_ic, stddev_samp(ic) AS std_ic
FROM (SELECT DISTINCT factor FROM cells) LEFT JOIN dates USING (factor) GROUP BY factor
