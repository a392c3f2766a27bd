WITH pairs AS (
    SELECT index_name, rate AS x, lead(rate) OVER (PARTITION BY index_name ORDER BY fixing_date) AS y
    FROM fixing_load QUALIFY y IS NOT NULL
), lines AS (
    SELECT index_name, count(*) AS n_pairs, regr_slope(y, x) AS slope, regr_intercept(y, x) AS c
    FROM pairs GROUP BY index_name HAVING count(*) >= 30 AND count(DISTINCT x) > 1
), fits AS (
    SELECT index_name, n_pairs, slope, c, IF(slope > 0 AND slope < 1, slope, NULL) AS b,
        sqrt(sum((y - c - slope * x) ^ 2) / (n_pairs - 2)) AS s
    FROM lines JOIN pairs USING (index_name) GROUP BY index_name, n_pairs, slope, c
)
SELECT index_name, n_pairs, slope, -252 * ln(b) AS mean_reversion, c / (1 - b) AS long_run_rate,
    s * sqrt(2 * mean_reversion / (1 - b ^ 2)) AS volatility
FROM fits
