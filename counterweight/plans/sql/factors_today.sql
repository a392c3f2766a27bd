WITH times AS (
    SELECT currency, b.day, IF(currency = 'EUR', (b.ticks - a.ticks) / (365 * 366), (b.day - a.day) / 365) AS t
    FROM day_clock a JOIN day_clock b ON a.day = DATE '2020-04-07' AND b.day >= a.day, unnest(['USD', 'EUR']) c(currency)
)
SELECT currency, day, exp(y0 - forward * (t - t0)) AS df
FROM times JOIN curve_segments ON curve_name = currency AND as_of = DATE '2020-04-07' AND t >= t0 AND t < until
