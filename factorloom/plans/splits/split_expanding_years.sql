-- Each panel row's split, with no lower limit on training.
SELECT row_id, trade_date,
    CASE WHEN year(trade_date) < 2018 THEN 'train' WHEN year(trade_date) < 2020 THEN 'valid'
        WHEN year(trade_date) < 2022 THEN 'test' END AS split
FROM factor_panel
