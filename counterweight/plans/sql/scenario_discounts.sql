-- The factor from a grid date to each day that some trade needs is exp(log_a - b * short rate).
WITH wanted AS (
    SELECT DISTINCT currency, grid_date, day, IF(currency = 'EUR', ticks, day - DATE '2020-04-07') AS time
    FROM (
        SELECT counterparty, 'USD' AS currency, unnest([accrual_start, pay_date]) AS day FROM unpaid_periods
        UNION SELECT counterparty, unnest(['USD', 'EUR']), maturity FROM trade_maturities WHERE product = 'forward'
        UNION SELECT counterparty, 'USD', unnest([value_date, end_date]) FROM index_periods
    ) JOIN valuation_grid USING (counterparty) JOIN day_clock USING (day)
    WHERE day >= grid_date AND step > 0
), nodes AS (
    SELECT n.*, IF(currency = 'EUR', ticks, day - DATE '2020-04-07') AS time
    FROM curve_nodes n JOIN day_clock ON day = node_date
)
SELECT w.currency, w.grid_date, w.day,
    l.log_a + (r.log_a - l.log_a) * (w.time - l.time) / (r.time - l.time) AS log_a,
    l.b + (r.b - l.b) * (w.time - l.time) / (r.time - l.time) AS b
FROM wanted w
JOIN nodes l ON l.currency = w.currency AND l.grid_date = w.grid_date AND l.time <= w.time
JOIN nodes r ON r.currency = l.currency AND r.grid_date = l.grid_date AND r.k = l.k + 1
WHERE w.time < r.time OR r.k = 10
UNION ALL
SELECT currency, DATE '2020-04-07', day, ln(df), 0 FROM factors_today
