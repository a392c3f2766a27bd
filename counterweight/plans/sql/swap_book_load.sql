SELECT * FROM (
    SELECT line_id AS trade_id, counterparty, dates[3] AS start_date, tenors[4] AS tenor,
        numbers[5] AS notional, numbers[6] AS fixed_rate, texts[7] AS side
    FROM trade_fields
    WHERE texts[1] = 'IRS' AND texts[7] IN ('Payer', 'Receiver')
) WHERE COLUMNS(*) IS NOT NULL
