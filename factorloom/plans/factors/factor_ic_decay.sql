-- Each factor's mean per-date rank correlation with the return over every horizon.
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
    SELECT factor, target, trade_date,
        (rank() OVER (g ORDER BY x) - rank() OVER (g ORDER BY x DESC)) / 2 AS factor_rank,
        (rank() OVER (g ORDER BY y) - rank() OVER (g ORDER BY y DESC)) / 2 AS return_rank
    FROM cells UNPIVOT (y FOR target IN (ret_1m, ret_3m, ret_5m, ret_10m))
    WHERE isfinite(x) AND isfinite(y) WINDOW g AS (PARTITION BY factor, target, trade_date)
),
dates AS (
    SELECT factor, target, trade_date, corr(factor_rank, return_rank) AS ic
    FROM ranked GROUP BY ALL HAVING max(factor_rank) > 0 AND max(return_rank) > 0
)
SELECT factor,
    count(ic) FILTER (target = 'ret_1m') AS n_dates_1m, count(ic) FILTER (target = 'ret_3m') AS n_dates_3m,
    count(ic) FILTER (target = 'ret_5m') AS n_dates_5m, count(ic) FILTER (target = 'ret_10m') AS n_dates_10m,
    avg(ic) FILTER (target = 'ret_1m') AS mean_ic_1m, avg(ic) FILTER (target = 'ret_3m') AS mean_ic_3m,
    avg(ic) FILTER (target = 'ret_5m') AS mean_ic_5m, avg(ic) FILTER (target = 'ret_10m') AS mean_ic_10m
FROM (SELECT DISTINCT factor FROM cells) LEFT JOIN dates USING (factor) GROUP BY factor
