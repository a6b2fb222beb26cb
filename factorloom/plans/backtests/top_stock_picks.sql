-- Each model's ten best-rated stocks per date, and whether they are new.
WITH current_forecasts AS (
    SELECT * FROM forecasts WHERE trade_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY model_id, trade_date, instrument ORDER BY forecast_id DESC) = 1
),
picks AS (
    SELECT model_id, trade_date,
        row_number() OVER (PARTITION BY model_id, trade_date ORDER BY y_pred DESC, instrument)::INT AS pick_rank,
        instrument, y_pred, dense_rank() OVER (PARTITION BY model_id ORDER BY trade_date) AS turn
    FROM current_forecasts WHERE isfinite(y_pred) QUALIFY pick_rank <= 10
)
SELECT here.* EXCLUDE (turn), earlier.turn IS NULL AS is_new
FROM picks AS here LEFT JOIN picks AS earlier
    ON earlier.model_id = here.model_id AND earlier.instrument = here.instrument
    AND earlier.turn = here.turn - 1
