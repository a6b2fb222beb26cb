-- Every delivery's date text as a timestamp.
WITH stripped AS (
    SELECT DISTINCT feed_id, trim(date_text, ' ') AS date_text FROM panel_feed
),
dated AS (
    SELECT *,
        CASE WHEN date_text NOT LIKE '0000%' AND regexp_full_match(
                date_text, '(\d{4}-\d\d?-\d\d?|\d{4}/\d\d?/\d\d?|\d{8})( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
            THEN try_strptime(date_text, [
                '%Y-%m-%d', '%Y/%m/%d', '%Y%m%d', '%Y-%m-%d %H:%M:%S', '%Y/%m/%d %H:%M:%S', '%Y%m%d %H:%M:%S'])
        END AS parsed_at
    FROM stripped
)
SELECT feed_id,
    CASE WHEN coalesce(date_text, '') IN ('', 'NaT') THEN 'missing' WHEN parsed_at IS NULL THEN 'bad'
        ELSE 'ok' END AS status,
    parsed_at, strftime(parsed_at, '%Y-%m-%d %H:%M:%S') AS stamp
FROM dated
