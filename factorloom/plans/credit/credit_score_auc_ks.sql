-- AUC by comparing every two score levels, and KS, of the bureau score per year.
WITH levels AS (
    SELECT year(applied_on)::INTEGER AS applied_year, bureau_score AS score,
        count(*) FILTER (defaulted = 0) AS good, count(*) FILTER (defaulted = 1) AS bad
    FROM loan_applications WHERE bureau_score IS NOT NULL AND defaulted IN (0, 1) GROUP BY ALL
),
compared AS (
    SELECT applied_year, here.score, here.good, here.bad,
        here.good * sum(other.bad * (sign(here.score::BIGINT - other.score) + 1) / 2) AS wins,
        sum(if(other.score <= here.score, other.good, 0)) / nullif(sum(other.good), 0)
            - sum(if(other.score <= here.score, other.bad, 0)) / nullif(sum(other.bad), 0) AS gap
    FROM levels AS here JOIN levels AS other USING (applied_year)
    GROUP BY applied_year, here.score, here.good, here.bad
)
SELECT applied_year, sum(good)::BIGINT AS n_good, sum(bad)::BIGINT AS n_bad,
    sum(wins) / nullif(n_good * n_bad, 0) AS auc, max(abs(gap)) AS ks
FROM compared GROUP BY applied_year
