SELECT * FROM (
    SELECT line_id AS trade_id, counterparty, dates[3] AS valuation_date, dates[4] AS first_exercise,
        numbers[5] AS volume, numbers[6] AS spot, numbers[7] AS risk_free, numbers[8] AS dividend_yield,
        numbers[9] AS bs_vol, numbers[10] AS x0, numbers[11] AS x1, numbers[12] AS beta, numbers[13] AS eta,
        numbers[14] AS jump_intensity, numbers[15] AS speed, numbers[16] AS jump_vol,
        counts[17] AS grid_t, counts[18] AS grid_x, counts[19] AS grid_y
    FROM trade_fields
    WHERE texts[1] = 'SWING'
) WHERE COLUMNS(*) IS NOT NULL
