-- Wide enough for every date that the sample tables lead to.
WITH days AS (
    SELECT calendar_name, day::DATE AS calendar_date,
        isodow(day) < 6 AND NOT EXISTS (
            SELECT 1 FROM holidays h WHERE h.calendar_name = c.calendar_name AND h.holiday_date = day::DATE
        ) AS is_business
    FROM (SELECT calendar_name FROM holidays UNION SELECT unnest(['US', 'UK', 'EURO'])) c,
        range(DATE '1984-01-01', DATE '2082-01-01', INTERVAL 1 DAY) r(day)
), numbered AS (
    SELECT *, count(*) FILTER (is_business) OVER (PARTITION BY calendar_name ORDER BY calendar_date) AS n FROM days
), business AS (
    SELECT calendar_name AS name, n, calendar_date AS day FROM numbered WHERE is_business
)
SELECT d.calendar_name, d.calendar_date, d.is_business, f.day AS following_date, p.day AS preceding_date,
    IF(month(f.day) = month(d.calendar_date), f.day, p.day) AS modified_date,
    p2.day AS plus_two, m2.day AS minus_two, p3.day AS plus_three
FROM numbered d
JOIN business f ON f.name = d.calendar_name AND f.n = d.n + 1 - d.is_business::INT
JOIN business p ON p.name = d.calendar_name AND p.n = d.n
JOIN business p2 ON p2.name = d.calendar_name AND p2.n = d.n + 2
JOIN business p3 ON p3.name = d.calendar_name AND p3.n = d.n + 3
JOIN business m2 ON m2.name = d.calendar_name AND m2.n = d.n - 1 - d.is_business::INT
