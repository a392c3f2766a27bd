-- 2 N(x) - 1 is summed as its Taylor series.
WITH closing AS (
    SELECT curve_name, as_of, try_cast(expiry[:-2] AS INT) * IF(upper(expiry[-1]) = 'Y', 12, 1) AS expiry_months,
        try_cast(swap_length[:-2] AS INT) * IF(upper(swap_length[-1]) = 'Y', 12, 1) AS length_months, volatility
    FROM swaption_quotes
    WHERE regexp_full_match(expiry, '\d\d?[MYmy]') AND regexp_full_match(swap_length, '\d\d?[MYmy]')
        AND expiry_months > 0 AND length_months > 0 AND length_months % 6 = 0 AND isfinite(volatility) AND volatility > 0
    QUALIFY row_number() OVER (
        PARTITION BY curve_name, as_of, expiry_months, length_months ORDER BY received_at DESC, quote_id DESC) = 1
), dates AS (
    SELECT *, expiry_months / 12 + k / 2 AS t FROM closing, range(length_months // 6 + 1) r(k)
), legs AS (
    SELECT d.curve_name, d.as_of, expiry_months, length_months, volatility,
        sum(exp(y0 - forward * (t - t0))) FILTER (k > 0) / 2 AS annuity,
        sum(exp(y0 - forward * (t - t0)) * ((k = 0)::INT - (6 * k = length_months)::INT)) / annuity AS forward_rate
    FROM dates d LEFT JOIN curve_segments s ON s.curve_name = d.curve_name AND s.as_of = d.as_of AND t >= t0 AND t < until
    GROUP BY d.curve_name, d.as_of, expiry_months, length_months, volatility
)
SELECT * EXCLUDE (x), IF(forward_rate > 0, annuity * forward_rate * sqrt(2 / pi()) * list_sum(
    list_transform(range(40), lambda n: x * (-x * x / 2) ^ n / gamma(n + 1) / (2 * n + 1))), NULL) AS price
FROM (SELECT *, volatility * sqrt(expiry_months / 12) / 2 AS x FROM legs)
