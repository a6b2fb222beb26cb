-- Industry and market returns weighted by market value.
WITH current_panel AS (
    SELECT * FROM factor_panel
    QUALIFY row_number() OVER (PARTITION BY trade_date, instrument ORDER BY row_id DESC) = 1
),
kept AS (
    SELECT trade_date, coalesce(industry, 'unknown') AS industry, ret_1m, market_value AS w
    FROM current_panel WHERE isfinite(ret_1m) AND isfinite(market_value) AND market_value > 0
),
market AS (
    SELECT trade_date, sum(w) AS total, sum(w * ret_1m) / sum(w) AS market_return FROM kept GROUP BY ALL
)
SELECT trade_date, industry, count(*) AS n_stocks, sum(w) / total AS market_share,
    sum(w * ret_1m) / sum(w) AS industry_return, market_return
FROM kept JOIN market USING (trade_date) GROUP BY trade_date, industry, total, market_return
