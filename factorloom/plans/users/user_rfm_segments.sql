-- Every user's recency, frequency and spend, each rated from 1 to 5 by rank.
WITH paid AS (
    SELECT DISTINCT * FROM purchases WHERE user_id IS NOT NULL AND amount_cents > 0
),
users AS (
    SELECT user_id, ((SELECT max(purchased_at)::DATE FROM paid) - max(purchased_at)::DATE)::INT AS recency_days,
        count(*) AS frequency, sum(amount_cents)::BIGINT AS spend_cents
    FROM paid GROUP BY user_id
)
SELECT *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER AS r_score,
    (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INTEGER AS f_score,
    (1 + 5 * (rank() OVER (ORDER BY spend_cents) - 1) // count(*) OVER ())::INTEGER AS m_score,
    concat(r_score, f_score, m_score) AS segment
FROM users
