-- The stability index of each numeric feature in every year from 2020 against earlier years.
WITH loans AS (
    SELECT *, greatest(year(applied_on), 2019)::INTEGER AS applied_year FROM loan_applications
),
cells AS (
    SELECT * FROM loans UNPIVOT INCLUDE NULLS (x FOR feature IN (
        amount, annual_income, debt_ratio, utilization, late_payments, age, bureau_score))
),
sorted AS (
    SELECT feature, list(x ORDER BY x) AS xs FROM cells WHERE isfinite(x) AND applied_year = 2019 GROUP BY feature
),
cuts AS (
    SELECT feature, [xs[ceil(len(xs) * k / 10)::BIGINT] FOR k IN range(1, 10)] AS points FROM sorted
),
binned AS (
    SELECT feature, applied_year, if(isfinite(x), len([c FOR c IN points IF c < x]), 10) AS own_bin,
        unnest(range(11)) AS bin
    FROM cells JOIN cuts USING (feature)
),
shares AS (
    SELECT feature, applied_year, bin, count(*) AS n_rows,
        (count(*) FILTER (own_bin = bin) + 0.5) / (count(*) + 5.5) AS share
    FROM binned GROUP BY ALL
)
SELECT feature, a.applied_year, a.n_rows, sum((a.share - e.share) * ln(a.share / e.share)) AS psi
FROM shares AS a JOIN shares AS e USING (feature, bin)
WHERE a.applied_year >= 2020 AND e.applied_year = 2019 GROUP BY ALL
