-- The current panel rows after each cell has taken its latest usable delivery.
WITH stripped AS (
    SELECT DISTINCT feed_id, sent_at, trim(date_text, ' ') AS date_text, trim(instrument, ' ') AS instrument,
        lower(trim(factor, ' ')) AS factor, trim(value_text, ' ') AS value_text
    FROM panel_feed
),
dated AS (
    SELECT *,
        CASE WHEN date_text NOT LIKE '0000%' AND regexp_full_match(
                date_text, '(\d{4}-\d\d?-\d\d?|\d{4}/\d\d?/\d\d?|\d{8})( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
            THEN try_strptime(date_text, [
                '%Y-%m-%d', '%Y/%m/%d', '%Y%m%d', '%Y-%m-%d %H:%M:%S', '%Y/%m/%d %H:%M:%S', '%Y%m%d %H:%M:%S'])
        END AS parsed_at
    FROM stripped
),
typed AS (
    SELECT feed_id, sent_at, parsed_at::DATE AS trade_date, nullif(instrument, '') AS instrument,
        CASE WHEN factor IN (
            'turnover_rel_vol', 'pb_ratio', 'pcf_ratio', 'pe_ratio', 'ps_ratio', 'pct_change',
            'net_profit_growth', 'roe', 'op_profit_growth', 'revenue_growth', 'swing_index', 'equity_ratio',
            'cash_recovery', 'volume_vol', 'volume', 'amplitude', 'turnover', 'market_value')
            THEN factor END AS factor,
        CASE WHEN regexp_full_match(value_text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            AND isfinite(TRY_CAST(value_text AS DOUBLE)) THEN TRY_CAST(value_text AS DOUBLE) END AS factor_value
    FROM dated
),
delivered AS (
    SELECT * FROM typed
    WHERE trade_date IS NOT NULL AND instrument IS NOT NULL AND factor IS NOT NULL AND factor_value IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY trade_date, instrument, factor ORDER BY sent_at DESC, feed_id DESC) = 1
),
current_panel AS (
    SELECT * FROM factor_panel
    QUALIFY row_number() OVER (PARTITION BY trade_date, instrument ORDER BY row_id DESC) = 1
),
cells AS (
    SELECT * FROM current_panel UNPIVOT INCLUDE NULLS (x FOR factor IN (
        turnover_rel_vol, pb_ratio, pcf_ratio, pe_ratio, ps_ratio, pct_change, net_profit_growth, roe,
        op_profit_growth, revenue_growth, swing_index, equity_ratio, cash_recovery, volume_vol, volume,
        amplitude, turnover, market_value))
),
merged AS (
    SELECT trade_date, instrument, factor, coalesce(factor_value, if(isnan(x), NULL, x)) AS v,
        CASE WHEN count(row_id) OVER k = 0 THEN 'inserted' WHEN count(feed_id) OVER k > 0 THEN 'updated'
            ELSE 'kept' END AS origin
    FROM cells FULL JOIN delivered USING (trade_date, instrument, factor)
    WINDOW k AS (PARTITION BY trade_date, instrument)
)
SELECT * FROM (SELECT trade_date, instrument, origin, factor, v FROM merged)
PIVOT (first(v) FOR factor IN (
    'turnover_rel_vol', 'pb_ratio', 'pcf_ratio', 'pe_ratio', 'ps_ratio', 'pct_change',
    'net_profit_growth', 'roe', 'op_profit_growth', 'revenue_growth', 'swing_index', 'equity_ratio',
    'cash_recovery', 'volume_vol', 'volume', 'amplitude', 'turnover', 'market_value'))
