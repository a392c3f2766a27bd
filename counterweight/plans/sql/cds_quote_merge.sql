SELECT issuer, as_of, try_cast(tenor[:-2] AS INT) * IF(upper(tenor[-1]) = 'Y', 12, 1) AS tenor_months, quote_id, spread, recovery
FROM cds_quotes
WHERE regexp_full_match(tenor, '\d\d?[MYmy]') AND tenor_months > 0
    AND isfinite(spread) AND spread > 0 AND recovery >= 0 AND recovery < 1
QUALIFY row_number() OVER (PARTITION BY issuer, as_of, tenor_months ORDER BY received_at DESC, quote_id DESC) = 1
