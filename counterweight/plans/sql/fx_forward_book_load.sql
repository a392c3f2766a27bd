SELECT * FROM (
    SELECT line_id AS trade_id, counterparty, dates[3] AS start_date, tenors[4] AS tenor,
        numbers[5] AS notional, numbers[6] AS strike, nullif(texts[7], '') AS ccy1, nullif(texts[8], '') AS ccy2
    FROM trade_fields
    WHERE texts[1] = 'FXFWD'
) WHERE COLUMNS(* EXCLUDE (ccy1, ccy2)) IS NOT NULL
