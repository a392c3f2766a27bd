WITH live AS MATERIALIZED (
    SELECT trade_id, counterparty, step, notional, strike, (maturity - g.grid_date) / 365 AS y,
        u.log_a AS usd_a, u.b AS usd_b, e.log_a AS eur_a, e.b AS eur_b
    FROM fx_forward_book_load
    JOIN trade_maturities USING (trade_id, counterparty)
    JOIN valuation_grid g USING (counterparty)
    LEFT JOIN scenario_discounts u ON u.currency = 'USD' AND u.grid_date = g.grid_date AND u.day = maturity
    LEFT JOIN scenario_discounts e ON e.currency = 'EUR' AND e.grid_date = g.grid_date AND e.day = maturity
    WHERE maturity >= g.grid_date
)
SELECT trade_id, counterparty, path_id, step,
    notional * (fx_spot * exp(eur_a - eur_b * eur_rate) - strike * exp(usd_a - usd_b * usd_rate)) AS npv,
    notional * (1.1856 - strike / (1 + IF(y = 0, 0, exp(usd_a - usd_b * usd_rate) ^ (-1 / y) - 1) * y)) AS static_npv
FROM live JOIN market_paths USING (counterparty, step)
