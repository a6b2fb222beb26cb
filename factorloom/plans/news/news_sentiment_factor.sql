-- The tone of each panel row's news from the start of the previous month until its date.
SELECT row_id, count(label) AS n_sentences, avg(label - 1) AS tone
FROM factor_panel AS panel LEFT JOIN news_sentences AS news
    ON news.instrument = panel.instrument AND label IN (0, 1, 2)
    AND published_at >= date_trunc('month', trade_date) - INTERVAL 1 MONTH AND published_at < trade_date
GROUP BY row_id
