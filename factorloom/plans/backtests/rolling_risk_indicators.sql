-- Return and risk of every strategy over the twelve months up to each period.
WITH current_returns AS (
    SELECT * FROM strategy_returns
    QUALIFY row_number() OVER (PARTITION BY strategy_id, period_end ORDER BY entry_id DESC) = 1
),
windows AS (
    SELECT strategy_id, here.period_end, earlier.period_end AS earned_on, earlier.ret
    FROM current_returns AS here JOIN current_returns AS earlier USING (strategy_id)
    WHERE isfinite(here.ret) AND isfinite(earlier.ret) AND earlier.period_end <= here.period_end
        AND earlier.period_end >= date_trunc('month', here.period_end) - INTERVAL 11 MONTH
),
compounded AS (
    SELECT *, product(1 + ret) OVER (PARTITION BY strategy_id, period_end ORDER BY earned_on) AS wealth
    FROM windows
),
curve AS (
    SELECT *, greatest(1, max(wealth) OVER (PARTITION BY strategy_id, period_end ORDER BY earned_on)) AS peak,
        wealth / peak - 1 AS drawdown
    FROM compounded
)
SELECT strategy_id, period_end, count(*) AS n_periods, arg_max(wealth, earned_on) - 1 AS cumulative_return,
    min(drawdown) AS max_drawdown,
    if(count(*) > 1 AND min(ret) = max(ret), 0, stddev_samp(ret)) * sqrt(12) AS volatility,
    12 * avg(ret) / nullif(volatility, 0) AS sharpe
FROM curve GROUP BY strategy_id, period_end
