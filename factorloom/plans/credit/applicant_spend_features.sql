-- Each applicant's recency, and frequency and spend over 180 days, before the application day.
WITH paid AS (
    SELECT DISTINCT * FROM purchases WHERE user_id IS NOT NULL AND amount_cents > 0
),
earlier AS (
    SELECT loan_id, applied_on - purchased_at::DATE AS days, amount_cents
    FROM loan_applications AS loans
    LEFT JOIN paid ON paid.user_id = loans.user_id AND purchased_at::DATE < applied_on
)
SELECT loan_id, min(days)::INTEGER AS recency_days, count(*) FILTER (days <= 180) AS frequency_180d,
    coalesce(sum(amount_cents) FILTER (days <= 180), 0)::BIGINT AS spend_cents_180d
FROM earlier GROUP BY loan_id
