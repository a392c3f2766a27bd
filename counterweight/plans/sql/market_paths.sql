-- Both short rates and the spot, stepped along every path by their recurrences.
WITH RECURSIVE steps AS MATERIALIZED (
    SELECT counterparty, step, grid_date, t, dt, exp(-0.376739 * dt) AS decay,
        0.0209835 * sqrt((1 - exp(-2 * 0.376739 * dt)) / (2 * 0.376739)) AS deviation,
        u.forward + 0.5 * (0.0209835 * (1 - exp(-0.376739 * t)) / 0.376739) ^ 2 AS usd_mean,
        e.forward + 0.5 * (0.0209835 * (1 - exp(-0.376739 * t)) / 0.376739) ^ 2 AS eur_mean
    FROM valuation_grid
    JOIN curve_segments u ON u.curve_name = 'USD' AND u.as_of = DATE '2020-04-07' AND t >= u.t0 AND t < u.until
    JOIN curve_segments e ON e.curve_name = 'EUR' AND e.as_of = DATE '2020-04-07' AND t >= e.t0 AND t < e.until
), shocks AS MATERIALIZED (
    SELECT path_id, step, IF(isfinite(z), z, 0) AS z
    FROM (SELECT path_id, step FROM path_draws, (SELECT DISTINCT step FROM valuation_grid))
    LEFT JOIN (SELECT path_id, generate_subscripts(draws, 1) AS step, unnest(draws) AS z FROM path_draws) USING (path_id, step)
), walk AS (
    SELECT counterparty, path_id, step, grid_date, t, usd_mean, eur_mean,
        usd_mean AS usd_rate, eur_mean AS eur_rate, 1.1856::DOUBLE AS fx_spot
    FROM steps, path_draws WHERE step = 0
    UNION ALL
    SELECT s.counterparty, w.path_id, s.step, s.grid_date, s.t, s.usd_mean, s.eur_mean,
        s.usd_mean + (w.usd_rate - w.usd_mean) * decay + deviation * z,
        s.eur_mean + (w.eur_rate - w.eur_mean) * decay + deviation * z,
        w.fx_spot * exp((w.usd_rate - w.eur_rate - 0.02) * dt + 0.2 * sqrt(dt) * z)
    FROM walk w
    JOIN steps s ON s.counterparty = w.counterparty AND s.step = w.step + 1
    JOIN shocks d ON d.path_id = w.path_id AND d.step = w.step + 1
)
SELECT * EXCLUDE (usd_mean, eur_mean) FROM walk
