WITH quotes AS (
    SELECT q.*, plus_three AS origin, upper(tenor[-1]) AS unit,
        IF(regexp_full_match(tenor, '\d\d?[WMYwmy]'), try_cast(tenor[:-2] AS INT), 0) AS n
    FROM rate_quotes q JOIN calendar_days ON calendar_name = 'EURO' AND calendar_date = as_of
    WHERE isfinite(quote_value)
    QUALIFY row_number() OVER (PARTITION BY curve_name, as_of, kind, tenor, maturity ORDER BY received_at DESC, quote_id DESC) = 1
), years AS (
    SELECT *, (origin + to_years(k::INT))::DATE AS s, (origin + to_years(k::INT + 1))::DATE AS e
    FROM quotes, range(99) r(k) WHERE kind = 'swap' AND unit = 'Y' AND k < n
), half_years AS (
    SELECT *, (maturity - to_months(6 * k::INT + 6))::DATE AS s, (maturity - to_months(6 * k::INT))::DATE AS e
    FROM quotes, range(200) r(k) WHERE kind = 'bond' AND isfinite(coupon) AND e > origin
), flows AS (
    SELECT quote_id, origin AS pay_date, -1::DOUBLE AS amount FROM quotes
    WHERE n > 0 AND (kind = 'deposit' OR kind = 'swap' AND unit = 'Y')
    UNION ALL
    SELECT quote_id, modified_date, 1 + quote_value * (modified_date - origin) / IF(day_count = 'act_365f', 365, 360)
    FROM quotes JOIN calendar_days ON calendar_name = 'EURO' AND calendar_date = (origin + n * CASE unit
        WHEN 'W' THEN INTERVAL 7 DAY WHEN 'M' THEN INTERVAL 1 MONTH ELSE INTERVAL 1 YEAR END)::DATE
    WHERE kind = 'deposit' AND n > 0
    UNION ALL
    SELECT quote_id, e, quote_value * (360 + least(day(e), 30) - least(day(s), 30)) / 360 + IF(k = n - 1, 1, 0) FROM years
    UNION ALL
    SELECT quote_id, e, coupon / 2 + IF(k = 0, 1, 0) FROM half_years
    UNION ALL
    SELECT quote_id, origin, -(quote_value / 100 + coupon / 2 * (origin - s) / (e - s)) FROM half_years WHERE s <= origin
)
SELECT quote_id, pay_date, curve_name, as_of, origin, sum(amount) AS amount
FROM flows JOIN quotes USING (quote_id) GROUP BY ALL
