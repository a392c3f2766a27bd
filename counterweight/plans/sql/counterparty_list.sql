SELECT counterparty, row_number() OVER (ORDER BY counterparty) AS list_no, count(*) AS n_lines,
    count(*) FILTER (route = 'swap') AS n_swaps,
    count(*) FILTER (route = 'forward') AS n_forwards,
    count(*) FILTER (route = 'swing') AS n_swings
FROM trade_fields JOIN instrument_line_routing USING (line_id)
WHERE counterparty IS NOT NULL
GROUP BY counterparty
