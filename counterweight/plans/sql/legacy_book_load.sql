SELECT line_id AS trade_id, file_name, IF(texts[1] = 'IRS', 'swap', 'forward') AS product,
    dates[2] AS start_date, tenors[3] AS tenor, numbers[4] AS notional,
    IF(texts[1] = 'IRS', numbers[5], NULL) AS fixed_rate,
    IF(texts[1] = 'IRS', texts[6], NULL) AS side,
    IF(texts[1] = 'IRS', NULL, numbers[5]) AS strike,
    IF(texts[1] = 'IRS', NULL, nullif(texts[6], '')) AS ccy1,
    IF(texts[1] = 'IRS', NULL, nullif(texts[7], '')) AS ccy2
FROM trade_fields
WHERE layout = 'legacy'
    AND (texts[1] = 'FXFWD' OR texts[1] = 'IRS' AND texts[6] IN ('Payer', 'Receiver'))
    AND dates[2] IS NOT NULL AND tenors[3] IS NOT NULL AND numbers[4] IS NOT NULL AND numbers[5] IS NOT NULL
