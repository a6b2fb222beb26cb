-- Each sentence's split when there are no validation years.
SELECT sentence_id, published_at,
    CASE WHEN year(published_at) < 2020 THEN 'train' WHEN year(published_at) < 2022 THEN 'test' END AS split
FROM news_sentences
