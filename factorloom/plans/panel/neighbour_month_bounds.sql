-- The first and last day of the months around each delivery's reporting month.
WITH parts AS (
    SELECT DISTINCT feed_id, regexp_extract(trim(month_text, ' '), '^(\d{4})-(\d\d?)(?:-|$)', ['y', 'm']) AS part
    FROM panel_feed
),
numbers AS (
    SELECT feed_id, TRY_CAST(part.y AS INTEGER) AS y, TRY_CAST(part.m AS INTEGER) AS m FROM parts
),
months AS (
    SELECT feed_id, CASE WHEN y >= 1000 AND m BETWEEN 1 AND 12 THEN make_date(y, m, 1) END AS first_day
    FROM numbers
)
SELECT feed_id,
    (first_day - INTERVAL 1 MONTH)::DATE AS last_month_start, first_day - 1 AS last_month_end,
    (first_day + INTERVAL 1 MONTH)::DATE AS next_month_start, last_day(next_month_start) AS next_month_end
FROM months
