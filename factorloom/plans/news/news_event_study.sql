-- Mean weekly returns over the market's, from four weeks before to four weeks after news of each tone.
WITH prices AS (
    SELECT instrument, CAST(date_trunc('week', quote_date) AS DATE) AS monday, close_price
    FROM price_quotes WHERE isfinite(close_price) AND close_price > 0
    QUALIFY row_number() OVER (PARTITION BY instrument, monday ORDER BY quote_date DESC, quote_id DESC) = 1
),
changes AS (
    SELECT later.instrument, later.monday, later.close_price / earlier.close_price - 1 AS ret
    FROM prices later JOIN prices earlier ON later.instrument = earlier.instrument AND later.monday = earlier.monday + 7
),
abnormal AS (SELECT instrument, monday, ret - avg(ret) OVER (PARTITION BY monday) AS excess FROM changes),
events AS (
    SELECT instrument, CAST(date_trunc('week', published_at) AS DATE) AS event_monday,
        CASE sign(count(*) FILTER (label = 2) - count(*) FILTER (label = 0))
            WHEN 1 THEN 'positive' WHEN -1 THEN 'negative' ELSE 'neutral' END AS tone
    FROM news_sentences WHERE label IN (0, 1, 2) GROUP BY instrument, event_monday
),
offsets AS (
    SELECT tone, CAST((monday - event_monday) / 7 AS INTEGER) AS week_offset,
        count(*) AS n_events, avg(excess) AS mean_abnormal
    FROM events JOIN abnormal USING (instrument) WHERE abs(monday - event_monday) <= 28 GROUP BY ALL
)
SELECT *, sum(mean_abnormal) OVER (PARTITION BY tone ORDER BY week_offset) AS cumulative_abnormal FROM offsets
