SELECT counterparty, fixing_date, v.plus_two AS value_date, e.modified_date AS end_date
FROM reset_ladder
JOIN calendar_days v ON v.calendar_name = 'UK' AND v.calendar_date = fixing_date
JOIN calendar_days e ON e.calendar_name = 'UK' AND e.calendar_date = (v.plus_two + INTERVAL 3 MONTH)::DATE
WHERE fixing_date > DATE '2020-04-07'
