WITH trades AS (
    SELECT DISTINCT * FROM cds_trades
    WHERE side IN ('Buyer', 'Seller') AND isfinite(notional) AND notional > 0 AND isfinite(spread) AND spread > 0
        AND issuer IS NOT NULL AND start_date < maturity
), twentieths AS (
    SELECT day::DATE AS day FROM range(DATE '1985-03-20', DATE '2081-01-01', INTERVAL 3 MONTH) r(day)
), dates AS (
    SELECT trade_id, start_date AS day, false AS is_last FROM trades
    UNION ALL
    SELECT trade_id, day, day >= maturity FROM trades JOIN twentieths ON day > start_date AND day - INTERVAL 3 MONTH < maturity
), periods AS (
    SELECT trade_id, lag(following_date) OVER (PARTITION BY trade_id ORDER BY day) AS accrual_start,
        IF(is_last, day, following_date) AS accrual_end, following_date AS pay_date
    FROM dates JOIN calendar_days ON calendar_name = 'EURO' AND calendar_date = day
)
SELECT trade_id, (row_number() OVER (PARTITION BY trade_id ORDER BY accrual_end))::INT AS period_no,
    accrual_start, accrual_end, pay_date, notional * spread * (accrual_end - accrual_start) / 365 AS premium
FROM periods JOIN trades USING (trade_id) WHERE accrual_end > accrual_start
