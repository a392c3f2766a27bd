SELECT trade_id, counterparty, maturity, notional * (1.1856 * e.df - strike * u.df) AS npv,
    notional * (1.1856 - strike / (1 + IF(y = 0, 0, u.df ^ (-1 / y) - 1) * y)) AS static_npv
FROM (SELECT *, (maturity - DATE '2020-04-07') / 365 AS y FROM trade_maturities)
JOIN fx_forward_book_load USING (trade_id, counterparty)
JOIN factors_today e ON e.currency = 'EUR' AND e.day = maturity
JOIN factors_today u ON u.currency = 'USD' AND u.day = maturity
