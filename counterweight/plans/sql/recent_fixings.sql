WITH start AS (
    SELECT calendar_date AS day FROM calendar_days
    WHERE calendar_name = 'US' AND is_business AND calendar_date < DATE '2020-04-07'
    ORDER BY calendar_date DESC LIMIT 1 OFFSET 89
), days AS (
    SELECT index_name, fixing_date FROM fixing_load, start WHERE fixing_date >= day
    UNION
    SELECT index_name, calendar_date FROM calendar_days, start, (SELECT DISTINCT index_name FROM fixing_load)
    WHERE calendar_name = 'UK' AND is_business AND calendar_date BETWEEN day AND DATE '2020-04-07'
)
SELECT d.index_name, d.fixing_date, f.fixing_date IS DISTINCT FROM d.fixing_date AS is_missing, f.rate,
    f.fixing_date AS rate_date
FROM days d ASOF LEFT JOIN fixing_load f ON d.index_name = f.index_name AND d.fixing_date >= f.fixing_date
