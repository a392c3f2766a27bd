WITH split AS (
    SELECT counterparty, run_name, file_kind, line_no,
        regexp_extract_all(regexp_replace(line_text, '[\[\]]', '', 'g'), '[^ \t\r]+') AS tokens
    FROM (SELECT DISTINCT * FROM cube_lines)
    WHERE file_kind IN ('grid', 'cube')
), lines AS (
    SELECT *, row_number() OVER (PARTITION BY counterparty, run_name, file_kind ORDER BY line_no) - 1 AS k,
        list_transform(tokens, lambda f: CASE
            WHEN regexp_full_match(f, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(try_cast(f AS DOUBLE))
            THEN try_cast(f AS DOUBLE) END) AS numbers
    FROM split WHERE len(tokens) > 0
), sound AS (
    SELECT counterparty, run_name, count(*) FILTER (file_kind = 'grid') AS n
    FROM lines GROUP BY ALL
    HAVING n > 0 AND count(*) % n = 0
        AND bool_and(len(numbers) = IF(file_kind = 'grid', 1, 2) AND list_count(numbers) = len(numbers))
)
SELECT counterparty, run_name, c.k // n AS path_id, g.k::INT AS step, g.numbers[1] AS t,
    c.numbers[1] AS npv, c.numbers[2] AS npv_coll
FROM sound JOIN lines c USING (counterparty, run_name) JOIN lines g USING (counterparty, run_name)
WHERE c.file_kind = 'cube' AND g.file_kind = 'grid' AND g.k = c.k % n
