-- Per-date z-scores of every factor after clipping at five median absolute deviations.
WITH cells AS (
    SELECT * FROM factor_panel UNPIVOT INCLUDE NULLS (x FOR factor IN (
        turnover_rel_vol, pb_ratio, pcf_ratio, pe_ratio, ps_ratio, pct_change, net_profit_growth, roe,
        op_profit_growth, revenue_growth, swing_index, equity_ratio, cash_recovery, volume_vol, volume,
        amplitude, turnover, market_value))
),
finite AS (
    SELECT row_id, trade_date, factor, CASE WHEN isfinite(x) THEN x END AS x FROM cells
),
centred AS (
    SELECT *, median(x) OVER (PARTITION BY trade_date, factor) AS m FROM finite
),
spread AS (
    SELECT *, median(abs(x - m)) OVER (PARTITION BY trade_date, factor) AS d FROM centred
),
clipped AS (
    SELECT *, if(x IS NULL, NULL, least(greatest(x, m - 5 * d), m + 5 * d)) AS c FROM spread
),
scaled AS (
    SELECT *, if(min(c) OVER g = max(c) OVER g, c - c, (c - avg(c) OVER g) / stddev_samp(c) OVER g) AS v
    FROM clipped WINDOW g AS (PARTITION BY trade_date, factor)
)
SELECT * FROM (SELECT row_id, factor, v FROM scaled) PIVOT (first(v) FOR factor IN (
    'turnover_rel_vol', 'pb_ratio', 'pcf_ratio', 'pe_ratio', 'ps_ratio', 'pct_change',
    'net_profit_growth', 'roe', 'op_profit_growth', 'revenue_growth', 'swing_index', 'equity_ratio',
    'cash_recovery', 'volume_vol', 'volume', 'amplitude', 'turnover', 'market_value'))
