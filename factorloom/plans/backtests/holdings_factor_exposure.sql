-- The mean scaled rank, in every factor, of each model's best-rated fifth.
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
current_forecasts AS (
    SELECT * FROM forecasts WHERE trade_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY model_id, trade_date, instrument ORDER BY forecast_id DESC) = 1
),
holdings AS (
    SELECT model_id, trade_date, instrument FROM current_forecasts WHERE isfinite(y_true) AND isfinite(y_pred)
    QUALIFY row_number() OVER (PARTITION BY model_id, trade_date ORDER BY y_pred DESC, instrument)
        <= ceil(count(*) OVER (PARTITION BY model_id, trade_date) / 5)
),
held_cells AS (SELECT *, unnest((SELECT list(DISTINCT factor) FROM cells)) AS factor FROM holdings),
dates AS (
    SELECT model_id, factor, avg(exposure) AS tilt, count(*) - count(exposure) AS unmatched
    FROM held_cells LEFT JOIN exposures USING (trade_date, instrument, factor) GROUP BY model_id, factor, trade_date
)
SELECT model_id, factor, count(tilt) AS n_dates, sum(unmatched)::BIGINT AS n_unmatched,
    avg(tilt) AS mean_exposure, stddev_samp(tilt) AS std_exposure
FROM dates GROUP BY model_id, factor
