-- The naive Bayes class and its posterior for every sentence outside the training set.
WITH news AS (
    SELECT *, coalesce(label IN (0, 1, 2) AND year(published_at) < 2020, false) AS trains FROM news_sentences
),
occurrences AS (
    SELECT sentence_id, label, trains, unnest(regexp_extract_all(lower(sentence), '[\p{L}\p{N}]+')) AS term
    FROM news
),
vocabulary AS (
    SELECT DISTINCT term FROM occurrences WHERE trains
),
counts AS (
    SELECT label, term, count(*) AS n FROM occurrences WHERE trains GROUP BY ALL
),
classes AS (
    SELECT label, ln(count(*) / sum(count(*)) OVER ()) AS log_prior,
        (SELECT coalesce(sum(n), 0) FROM counts WHERE counts.label = news.label)
            + (SELECT count(*) FROM vocabulary) AS total
    FROM news WHERE trains GROUP BY label
),
candidates AS (
    SELECT sentence_id, unnest([0, 1, 2]) AS label FROM news WHERE NOT trains
),
known AS (
    SELECT sentence_id, term FROM occurrences JOIN vocabulary USING (term)
),
scores AS (
    SELECT sentence_id, label,
        log_prior + sum(if(term IS NULL, 0, ln((coalesce(n, 0) + 1) / total))) AS score,
        score - max(score) OVER (PARTITION BY sentence_id) AS lag_behind_best
    FROM candidates JOIN classes USING (label)
    LEFT JOIN known USING (sentence_id) LEFT JOIN counts USING (label, term)
    GROUP BY sentence_id, label, log_prior
),
winners AS (
    SELECT sentence_id, min(label) FILTER (lag_behind_best >= -1e-9) AS prediction,
        exp(arg_min(lag_behind_best, label) FILTER (lag_behind_best >= -1e-9))
            / sum(exp(lag_behind_best)) AS confidence
    FROM scores GROUP BY sentence_id
)
SELECT sentence_id, prediction, confidence FROM news LEFT JOIN winners USING (sentence_id) WHERE NOT trains
