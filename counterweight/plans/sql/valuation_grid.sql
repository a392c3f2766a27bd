WITH horizon AS (
    SELECT counterparty, max(maturity) AS last_maturity, ceil((last_maturity - DATE '2020-04-07') / 360)::INT AS horizon_years
    FROM trade_maturities GROUP BY counterparty HAVING last_maturity > DATE '2020-04-07'
), dates AS (
    SELECT counterparty, DATE '2020-04-07' + 7 * week::INT AS grid_date FROM horizon, range(52 * horizon_years) r(week)
    UNION SELECT counterparty, fixing_date FROM reset_ladder
)
SELECT counterparty, (row_number() OVER by_date - 1)::INT AS step, grid_date, (grid_date - DATE '2020-04-07') / 360 AS t,
    coalesce(t - lag(t) OVER by_date, 0) AS dt, last_maturity, horizon_years
FROM dates JOIN horizon USING (counterparty)
WHERE grid_date <= last_maturity
WINDOW by_date AS (PARTITION BY counterparty ORDER BY grid_date)
