WITH segments AS (
    SELECT * FROM curve_segments WHERE curve_name = 'USD' AND as_of = DATE '2020-04-07'
), bumped AS (
    SELECT b.pillar_date, s.t0, s.t1, s.until,
        s.y0 - IF(s.previous_pillar = b.pillar_date, 0.0001 * b.t1, 0) AS y0,
        s.y1 - IF(s.pillar_date = b.pillar_date, 0.0001 * b.t1, 0) AS y1
    FROM segments s, segments b
), moves AS (
    SELECT pillar_date, day, exp(y0 + (y1 - y0) * (t - t0) / (t1 - t0)) - df AS df
    FROM (SELECT *, (day - DATE '2020-04-07') / 365 AS t FROM factors_today WHERE currency = 'USD')
    JOIN bumped ON t >= t0 AND t < until
)
SELECT counterparty, p.pillar_date,
    sum(IF(fixing_date > DATE '2020-04-07', signed_notional * (s.df - p.df), amount * p.df)) AS npv_change
FROM unpaid_periods
JOIN moves p ON p.day = pay_date
LEFT JOIN moves s ON s.day = accrual_start AND s.pillar_date = p.pillar_date
GROUP BY ALL
