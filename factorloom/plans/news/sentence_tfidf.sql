-- The TF-IDF weight of every term of every sentence.
WITH occurrences AS (
    SELECT sentence_id, unnest(regexp_extract_all(lower(sentence), '[\p{L}\p{N}]+')) AS term
    FROM news_sentences
)
SELECT sentence_id, term, count(*) AS term_count, count(*) OVER (PARTITION BY term) AS doc_count,
    term_count * ln(((SELECT count(*) FROM news_sentences) + 1) / (doc_count + 1)) AS tfidf
FROM occurrences GROUP BY sentence_id, term
