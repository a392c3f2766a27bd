WITH trades AS (
    SELECT trade_id, counterparty, 'swap' AS product, plus_two AS settlement, tenor
    FROM swap_book_load JOIN calendar_days ON calendar_name = 'US' AND calendar_date = start_date
    UNION ALL
    SELECT trade_id, counterparty, 'forward', start_date, tenor FROM fx_forward_book_load
)
SELECT trade_id, counterparty, product, settlement, IF(product = 'swap', modified_date, following_date) AS maturity,
    maturity >= DATE '2020-04-07' AS is_live
FROM trades JOIN calendar_days ON calendar_name = 'US' AND calendar_date = (settlement + tenor[:-2]::INT * CASE tenor[-1]
    WHEN 'W' THEN INTERVAL 7 DAY WHEN 'M' THEN INTERVAL 1 MONTH ELSE INTERVAL 1 YEAR END)::DATE
