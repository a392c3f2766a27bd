WITH pillars AS (
    SELECT curve_name, as_of, pillar_date, ln(discount_factor) AS y1,
        IF(curve_name = 'EUR', (b.ticks - a.ticks) / (365 * 366), (pillar_date - as_of) / 365) AS t1
    FROM discount_curve_load JOIN day_clock a ON a.day = as_of JOIN day_clock b ON b.day = pillar_date
    WHERE pillar_date > as_of
), pairs AS (
    SELECT *, lag(t1, 1, 0) OVER by_date AS t0, lag(y1, 1, 0) OVER by_date AS y0,
        lag(pillar_date) OVER by_date AS previous_pillar,
        IF(lead(t1) OVER by_date IS NULL, 1e9, t1) AS until
    FROM pillars WINDOW by_date AS (PARTITION BY curve_name, as_of ORDER BY pillar_date)
)
SELECT *, (y0 - y1) / (t1 - t0) AS forward FROM pairs
