-- Missing factor values filled from the stock's last three months, or else its industry's or the market's median.
WITH current_panel AS (
    SELECT * FROM factor_panel
    QUALIFY row_number() OVER (PARTITION BY trade_date, instrument ORDER BY row_id DESC) = 1
),
cells AS (
    SELECT trade_date, instrument, industry, factor, CASE WHEN isfinite(raw) THEN raw END AS x
    FROM current_panel UNPIVOT INCLUDE NULLS (raw FOR factor IN (
        turnover_rel_vol, pb_ratio, pcf_ratio, pe_ratio, ps_ratio, pct_change, net_profit_growth, roe,
        op_profit_growth, revenue_growth, swing_index, equity_ratio, cash_recovery, volume_vol, volume,
        amplitude, turnover, market_value))
),
sources AS (
    SELECT *,
        CASE WHEN date_diff('month', max(trade_date) FILTER (x IS NOT NULL) OVER history, trade_date) <= 3
            THEN last_value(x IGNORE NULLS) OVER history END AS carried,
        CASE WHEN industry IS NOT NULL THEN median(x) OVER (PARTITION BY factor, trade_date, industry) END AS of_industry,
        median(x) OVER (PARTITION BY factor, trade_date) AS of_market
    FROM cells WINDOW history AS (PARTITION BY factor, instrument ORDER BY trade_date)
),
filled AS (
    SELECT trade_date, instrument,
        CAST(count(carried) FILTER (x IS NULL) OVER own AS INTEGER) AS n_carried,
        CAST(count(of_industry) FILTER (carried IS NULL) OVER own AS INTEGER) AS n_from_industry,
        CAST(count(of_market) FILTER (carried IS NULL AND of_industry IS NULL) OVER own AS INTEGER) AS n_from_market,
        factor, coalesce(carried, of_industry, of_market) AS x
    FROM sources WINDOW own AS (PARTITION BY trade_date, instrument)
)
SELECT * FROM filled
    PIVOT (first(x) FOR factor IN (
        turnover_rel_vol, pb_ratio, pcf_ratio, pe_ratio, ps_ratio, pct_change, net_profit_growth, roe,
        op_profit_growth, revenue_growth, swing_index, equity_ratio, cash_recovery, volume_vol, volume,
        amplitude, turnover, market_value))
