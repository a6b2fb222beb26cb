-- Each panel row's split for training spans of 3 years, 30 capped at 16, and no limit.
WITH labelled AS (
    SELECT *,
        CASE WHEN year(trade_date) < 2018 THEN 'train' WHEN year(trade_date) < 2020 THEN 'valid'
            WHEN year(trade_date) < 2022 THEN 'test' END AS split
    FROM factor_panel
)
SELECT row_id,
    if(year(trade_date) >= 2015, split, NULL) AS split_3,
    if(year(trade_date) >= 2002, split, NULL) AS split_30,
    split AS split_0
FROM labelled
