-- Node k of a day's curve is exp(log_a - b * short rate).
SELECT f.curve_name AS currency, grid_date, k, (grid_date + to_years(k::INT))::DATE AS node_date,
    (1 - exp(-0.376739 * k)) / 0.376739 AS b,
    (p.y0 - p.forward * (t + k - p.t0)) - (f.y0 - f.forward * (t - f.t0))
        + b * f.forward - 0.0209835 ^ 2 * b ^ 2 * (1 - exp(-2 * 0.376739 * t)) / (4 * 0.376739) AS log_a
FROM (SELECT DISTINCT grid_date, t, k FROM valuation_grid, range(11) r(k))
JOIN curve_segments f ON f.curve_name IN ('USD', 'EUR') AND f.as_of = DATE '2020-04-07' AND t >= f.t0 AND t < f.until
JOIN curve_segments p ON p.curve_name = f.curve_name AND p.as_of = f.as_of AND t + k >= p.t0 AND t + k < p.until
