-- Weight of evidence per bin and information value per feature of the closed training loans.
WITH loans AS (
    SELECT * FROM loan_applications WHERE year(applied_on) < 2020 AND defaulted IN (0, 1)
),
cells AS (
    SELECT * FROM loans UNPIVOT INCLUDE NULLS (x FOR feature IN (
        amount, annual_income, debt_ratio, utilization, late_payments, age, bureau_score))
),
sorted AS (
    SELECT feature, list(x ORDER BY x) AS xs FROM cells WHERE isfinite(x) GROUP BY feature
),
cuts AS (
    SELECT feature, [xs[ceil(len(xs) * k / 5)::BIGINT] FOR k IN range(1, 5)] AS points FROM sorted
),
binned AS (
    SELECT feature, defaulted,
        if(isfinite(x), (1 + len([c FOR c IN points IF c < x]))::VARCHAR, 'missing') AS bin
    FROM cells LEFT JOIN cuts USING (feature)
    UNION ALL SELECT 'home_status', defaulted, coalesce('=' || home_status, 'missing') FROM loans
    UNION ALL SELECT 'purpose', defaulted, coalesce('=' || purpose, 'missing') FROM loans
),
counts AS (
    SELECT feature, bin, count(*) FILTER (defaulted = 0) AS n_good, count(*) FILTER (defaulted = 1) AS n_bad
    FROM binned GROUP BY ALL
),
weighed AS (
    SELECT *, nullif(sum(n_good) OVER f, 0) AS g, nullif(sum(n_bad) OVER f, 0) AS b,
        ln(((n_good + 0.5) / g) / ((n_bad + 0.5) / b)) AS woe
    FROM counts WINDOW f AS (PARTITION BY feature)
)
SELECT feature, bin, n_good, n_bad, woe,
    sum((n_good / g - n_bad / b) * woe) OVER (PARTITION BY feature) AS information_value
FROM weighed
