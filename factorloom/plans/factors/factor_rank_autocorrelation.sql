-- The correlation of each factor's scaled ranks with those of the month before.
WITH current_panel AS (
    SELECT * FROM factor_panel
    QUALIFY row_number() OVER (PARTITION BY trade_date, instrument ORDER BY row_id DESC) = 1
),
cells AS (
    SELECT *, coalesce(isfinite(x), false) AS known FROM current_panel UNPIVOT INCLUDE NULLS (x FOR factor IN (
        turnover_rel_vol, pb_ratio, pcf_ratio, pe_ratio, ps_ratio, pct_change, net_profit_growth, roe,
        op_profit_growth, revenue_growth, swing_index, equity_ratio, cash_recovery, volume_vol, volume,
        amplitude, turnover, market_value))
),
exposures AS (
    SELECT factor, trade_date, instrument,
        if(known, (rank() OVER (g ORDER BY x) - rank() OVER (g ORDER BY x DESC)) / 2 / count(*) OVER g, 0) AS exposure
    FROM cells WINDOW g AS (PARTITION BY factor, trade_date, known)
),
pairs AS (
    SELECT factor, trade_date, exposure AS y, lag(exposure) OVER h AS x
    FROM exposures WINDOW h AS (PARTITION BY factor, instrument ORDER BY trade_date)
    QUALIFY date_diff('month', lag(trade_date) OVER h, trade_date) = 1
),
dates AS (
    SELECT factor, if(min(x) < max(x) AND min(y) < max(y), corr(y, x), NULL) AS r, avg(abs(y - x)) AS moved
    FROM pairs GROUP BY factor, trade_date
)
SELECT factor, count(r) AS n_dates, avg(r) AS mean_autocorrelation, min(r) AS min_autocorrelation,
    avg(moved) AS mean_rank_change
FROM (SELECT DISTINCT factor FROM cells) LEFT JOIN dates USING (factor) GROUP BY factor
