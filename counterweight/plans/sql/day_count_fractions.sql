WITH periods AS (
    SELECT *, end_date - start_date AS days, 30 * datediff('month', start_date, end_date) AS month_days,
        IF(day(start_date) = 31, 30, day(start_date)) AS d1, day(end_date) AS d2
    FROM bond_coupon_schedule JOIN valid_bonds USING (bond_id)
)
SELECT bond_id, period_no, days / 360 AS act_360, days / 365 AS act_365f,
    (e.leap_days - s.leap_days) / 366 + (e.other_days - s.other_days) / 365 AS act_act_isda,
    coupon_months / 12 * days / (end_date - regular_start) AS act_act_bond,
    (month_days + IF(d2 = 31 AND d1 = 30, 30, d2) - d1) / 360 AS thirty_360,
    (month_days + IF(d2 = 31, 30, d2) - d1) / 360 AS thirty_e_360,
    CASE day_count WHEN 'act_360' THEN act_360 WHEN 'act_365f' THEN act_365f WHEN 'act_act_isda' THEN act_act_isda
        WHEN 'act_act_bond' THEN act_act_bond WHEN 'thirty_360' THEN thirty_360 ELSE thirty_e_360 END AS own_fraction
FROM periods JOIN day_clock s ON s.day = start_date JOIN day_clock e ON e.day = end_date
