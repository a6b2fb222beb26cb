-- The six performance indicators of every strategy.
WITH current_returns AS (
    SELECT * FROM strategy_returns
    QUALIFY row_number() OVER (PARTITION BY strategy_id, period_end ORDER BY entry_id DESC) = 1
),
compounded AS (
    SELECT *, product(1 + ret) OVER (PARTITION BY strategy_id ORDER BY period_end) AS wealth
    FROM current_returns WHERE isfinite(ret)
),
curve AS (
    SELECT *, greatest(1, max(wealth) OVER (PARTITION BY strategy_id ORDER BY period_end)) AS peak,
        wealth / peak - 1 AS drawdown
    FROM compounded
),
indicators AS (
    SELECT strategy_id, count(*) AS n_periods, arg_max(wealth, period_end) - 1 AS cumulative_return,
        if(count(*) > 1 AND min(ret) = max(ret), 0, stddev_samp(ret)) * sqrt(12) AS volatility,
        12 * avg(ret) / nullif(volatility, 0) AS sharpe,
        min(drawdown) AS max_drawdown,
        sqrt(12) * avg(ret) / nullif(sqrt(avg(least(ret, 0) ^ 2)), 0) AS sortino,
        sum(greatest(ret, 0)) / nullif(sum(greatest(-ret, 0)), 0) AS omega
    FROM curve GROUP BY strategy_id
)
SELECT * REPLACE (coalesce(n_periods, 0) AS n_periods)
FROM (SELECT DISTINCT strategy_id FROM strategy_returns) LEFT JOIN indicators USING (strategy_id)
