-- Running counts of leap-year days and other days, whose differences give Act/Act ISDA years.
SELECT day::DATE AS day,
    count(*) FILTER (dayofyear(make_date(year(day), 12, 31)) = 366) OVER earlier AS leap_days,
    count(*) FILTER (dayofyear(make_date(year(day), 12, 31)) = 365) OVER earlier AS other_days,
    (365 * leap_days + 366 * other_days) AS ticks
FROM range(DATE '1980-01-01', DATE '2100-01-01', INTERVAL 1 DAY) r(day)
WINDOW earlier AS (ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
