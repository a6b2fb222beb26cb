-- Loans and defaults per tenth of the bureau score, with their cumulative shares.
WITH banded AS (
    SELECT *, (1 + 10 * (rank() OVER (ORDER BY bureau_score) - 1) // count(*) OVER ())::INTEGER AS band
    FROM loan_applications WHERE bureau_score IS NOT NULL AND defaulted IN (0, 1)
),
bands AS (
    SELECT band, max(bureau_score) AS highest_score, count(*) AS n_loans, sum(defaulted)::BIGINT AS n_defaults
    FROM banded GROUP BY band
)
SELECT 'bureau_score' AS score, *, n_defaults / n_loans AS default_rate,
    sum(n_loans) OVER (ORDER BY band) / sum(n_loans) OVER () AS refused_share,
    sum(n_defaults) OVER (ORDER BY band) / nullif(sum(n_defaults) OVER (), 0) AS captured_share
FROM bands
