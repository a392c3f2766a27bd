SELECT counterparty, route AS product, count(*) AS n_trades, sum(abs(numbers[5])) AS gross_size,
    max(received_at) AS last_received
FROM trade_fields JOIN instrument_line_routing USING (line_id)
WHERE route IN ('swap', 'forward', 'swing')
GROUP BY ALL
