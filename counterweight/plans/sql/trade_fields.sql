SELECT l.*, f.texts, f.numbers, f.dates, f.tenors, f.counts,
    CASE WHEN layout = 'current' AND regexp_full_match(texts[2], '\d{1,18}')
        THEN nullif(try_cast(texts[2] AS BIGINT), 0) END AS counterparty
FROM (SELECT DISTINCT * FROM instrument_lines) l
JOIN line_fields f ON f.source = 'instrument' AND f.line_id = l.line_id
