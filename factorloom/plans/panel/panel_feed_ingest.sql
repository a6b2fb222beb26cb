-- Every delivery with typed fields and the first reason, if any, why it is unusable.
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
)
SELECT * EXCLUDE (sent_at),
    CASE WHEN trade_date IS NULL THEN 'bad_date' WHEN instrument IS NULL THEN 'bad_instrument'
        WHEN factor IS NULL THEN 'bad_factor' WHEN factor_value IS NULL THEN 'bad_value'
        ELSE 'ok' END AS status
FROM typed
