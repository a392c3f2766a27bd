-- Every period of every swap, valued on every path and step. Sums of whole billionths don't depend on row order.
WITH periods AS MATERIALIZED (
    SELECT c.*, g.step, p.log_a AS pay_a, p.b AS pay_b, s.log_a AS start_a, s.b AS start_b
    FROM unpaid_periods c
    JOIN valuation_grid g ON g.counterparty = c.counterparty AND pay_date > g.grid_date
    LEFT JOIN scenario_discounts p ON p.currency = 'USD' AND p.grid_date = g.grid_date AND p.day = pay_date
    LEFT JOIN scenario_discounts s ON s.currency = 'USD' AND s.grid_date = g.grid_date AND s.day = accrual_start
), valued AS (
    SELECT trade_id, counterparty, path_id, c.step, leg, exp(pay_a - pay_b * usd_rate) AS df, CASE
        WHEN leg = 'fixed' OR fixing_date <= DATE '2020-04-07' THEN amount * df
        WHEN fixing_date > grid_date THEN signed_notional * (exp(start_a - start_b * usd_rate) - df)
        ELSE signed_notional * rate * year_fraction * df END AS value
    FROM periods c
    JOIN market_paths USING (counterparty, step)
    LEFT JOIN scenario_fixings USING (counterparty, path_id, fixing_date)
)
SELECT trade_id, counterparty, path_id, step,
    sum(IF(leg = 'fixed', value * 1e9, 0)::HUGEINT) / 1e9 AS fixed_leg,
    sum(IF(leg = 'floating', value * 1e9, 0)::HUGEINT) / 1e9 AS floating_leg
FROM valued GROUP BY ALL
