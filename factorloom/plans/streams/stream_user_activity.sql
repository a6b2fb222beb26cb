-- Every user's first and last purchase, purchase count and spend.
WITH paid AS (
    SELECT DISTINCT * FROM purchases WHERE user_id IS NOT NULL AND amount_cents > 0
)
SELECT user_id, min(purchased_at) AS first_purchase_at, max(purchased_at) AS last_purchase_at,
    count(*) AS frequency, sum(amount_cents)::BIGINT AS spend_cents
FROM paid GROUP BY user_id
