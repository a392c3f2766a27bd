SELECT i.counterparty, path_id, fixing_date, step, value_date, end_date,
    (exp(v.log_a - v.b * usd_rate) / exp(e.log_a - e.b * usd_rate) - 1) * 360 / (end_date - value_date) AS rate
FROM index_periods i
JOIN market_paths p ON p.counterparty = i.counterparty AND p.grid_date = fixing_date
JOIN scenario_discounts v ON v.currency = 'USD' AND v.grid_date = fixing_date AND v.day = value_date
JOIN scenario_discounts e ON e.currency = 'USD' AND e.grid_date = fixing_date AND e.day = end_date
