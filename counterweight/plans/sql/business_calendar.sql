SELECT calendar_name, calendar_date, is_business,
    (count(*) FILTER (is_business) OVER (PARTITION BY calendar_name ORDER BY calendar_date))::INT AS business_no,
    following_date, preceding_date, modified_date, plus_two, minus_two
FROM calendar_days
WHERE calendar_date BETWEEN DATE '1985-01-01' AND DATE '2080-12-31'
    AND calendar_name IN (SELECT calendar_name FROM holidays)
