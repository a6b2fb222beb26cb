-- Every strategy's wealth, peak and drawdown after each period.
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
)
SELECT strategy_id, period_end, wealth, peak, drawdown FROM curve
