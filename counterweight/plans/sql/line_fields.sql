-- The fields of every distinct line of the three line tables, each read as every type. Lists count from 1.
WITH lines AS (
    SELECT 'instrument' AS source, line_id, line_text FROM instrument_lines
    UNION SELECT 'curve', line_id, line_text FROM curve_lines
    UNION SELECT 'fixing', line_id, line_text FROM fixing_lines
), split AS (
    SELECT source, line_id,
        list_transform(string_split(line_text, ','), lambda f: trim(f, ' ' || chr(9) || chr(13) || chr(65279))) AS texts
    FROM lines
)
SELECT source, line_id, texts,
    list_transform(texts, lambda f: CASE
        WHEN regexp_full_match(f, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(try_cast(f AS DOUBLE))
        THEN try_cast(f AS DOUBLE) END) AS numbers,
    list_transform(
        list_transform(texts, lambda f: CASE
            WHEN regexp_full_match(f, '\d{4}-\d\d-\d\d') THEN try_strptime(f, '%Y-%m-%d')
            WHEN regexp_full_match(f, '\d\d?-\d\d?-\d{4}') THEN try_strptime(f, '%d-%m-%Y')
            WHEN regexp_full_match(f, '\d\d?/\d\d?/\d\d') THEN try_strptime(f[:-3] || '20' || f[-2:], '%d/%m/%Y') END),
        lambda d: CASE WHEN year(d) BETWEEN 1901 AND 2199 THEN d::DATE END) AS dates,
    list_transform(texts, lambda f: CASE
        WHEN regexp_full_match(f, '\d\d?[WMYwmy]') AND try_cast(f[:-2] AS INT) > 0 THEN ltrim(upper(f), '0') END) AS tenors,
    list_transform(texts, lambda f: CASE WHEN regexp_full_match(f, '\d{1,9}') THEN try_cast(f AS INT) END) AS counts
FROM split
