WITH unrolled AS (
    SELECT trade_id, leg, calendar, least((settlement + to_months(months * k::INT))::DATE, maturity) AS day
    FROM trade_maturities, (VALUES ('fixed', 6, 'US'), ('floating', 3, 'UK')) l(leg, months, calendar),
        range((maturity - settlement) // 80 + 3) r(k)
    WHERE product = 'swap'
), rolled AS (
    SELECT DISTINCT trade_id, leg, modified_date AS day
    FROM unrolled JOIN calendar_days ON calendar_name = calendar AND calendar_date = day
), periods AS (
    SELECT trade_id, leg, (row_number() OVER by_date)::INT AS period_no, day AS s, lead(day) OVER by_date AS e
    FROM rolled WINDOW by_date AS (PARTITION BY trade_id, leg ORDER BY day) QUALIFY e IS NOT NULL
)
SELECT trade_id, leg, period_no, counterparty, s AS accrual_start, e AS pay_date,
    IF(leg = 'floating', minus_two, NULL) AS fixing_date,
    IF(leg = 'floating', e - s, 360 * (year(e) - year(s)) + 30 * (month(e) - month(s))
        + IF(day(e) = 31 AND day(s) >= 30, 30, day(e)) - IF(day(s) = 31, 30, day(s))) / 360 AS year_fraction,
    notional * IF(side = 'Payer', 1, -1) * IF(leg = 'floating', 1, -1) AS signed_notional,
    IF(leg = 'fixed', signed_notional * fixed_rate * year_fraction, NULL) AS amount
FROM periods JOIN swap_book_load USING (trade_id) JOIN calendar_days ON calendar_name = 'UK' AND calendar_date = s
