-- Every stock's rank exposures, weighted by the factors' rank correlations of the past year, and the best fifth.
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
coefficients AS (
    SELECT factor, trade_date AS past_date, corr(factor_rank, return_rank) AS ic
    FROM ranked GROUP BY ALL HAVING max(factor_rank) > 0 AND max(return_rank) > 0
),
weights AS (
    SELECT trade_date, factor, avg(ic) AS weight
    FROM (SELECT DISTINCT trade_date FROM current_panel)
    JOIN coefficients ON date_diff('month', past_date, trade_date) BETWEEN 1 AND 12
    GROUP BY ALL
),
exposures AS (
    SELECT factor, trade_date, instrument,
        (rank() OVER (g ORDER BY x) + count(*) OVER (g ORDER BY x) - 1) / 2 / count(*) OVER g - 0.5 AS exposure
    FROM cells WHERE isfinite(x) WINDOW g AS (PARTITION BY factor, trade_date)
),
scores AS (
    SELECT trade_date, instrument, sum(weight * coalesce(exposure, 0)) AS score
    FROM current_panel JOIN weights USING (trade_date) LEFT JOIN exposures USING (trade_date, instrument, factor)
    GROUP BY ALL
)
SELECT *, row_number() OVER (g ORDER BY round(score, 10) DESC, instrument) <= ceil(count(*) OVER g / 5) AS held
FROM scores WINDOW g AS (PARTITION BY trade_date)
