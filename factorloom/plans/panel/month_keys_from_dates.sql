-- Each sentence's month, its neighbours and its first and last day.
WITH months AS (
    SELECT sentence_id, date_trunc('month', published_at)::DATE AS month_start FROM news_sentences
)
SELECT sentence_id, strftime(month_start, '%Y-%m') AS cur_month,
    strftime(month_start - INTERVAL 1 MONTH, '%Y-%m') AS last_month,
    strftime(month_start + INTERVAL 1 MONTH, '%Y-%m') AS next_month,
    strftime(month_start - INTERVAL 3 MONTH, '%Y-%m') AS last_month_3,
    strftime(month_start + INTERVAL 3 MONTH, '%Y-%m') AS next_month_3,
    month_start, last_day(month_start) AS month_end
FROM months
