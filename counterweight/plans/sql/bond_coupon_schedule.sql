WITH dates AS (
    SELECT bond_id, issue_date, (maturity - to_months(coupon_months * k::INT))::DATE AS day,
        IF(kind = 'floating' AND maturity = last_day(maturity), last_day(day), day) AS end_date
    FROM (SELECT * FROM valid_bonds WHERE kind != 'zero'), range((maturity - issue_date) // (28 * coupon_months) + 3) r(k)
), periods AS (
    SELECT *, lag(end_date) OVER (PARTITION BY bond_id ORDER BY end_date) AS regular_start FROM dates
)
SELECT bond_id, (row_number() OVER (PARTITION BY bond_id ORDER BY end_date))::INT AS period_no, regular_start,
    greatest(regular_start, issue_date) AS start_date, end_date
FROM periods WHERE end_date > issue_date
