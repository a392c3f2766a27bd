SELECT curve_name, as_of, dates[1] AS delivery_date, first(numbers[2] ORDER BY received_at DESC, l.line_id DESC) AS price
FROM curve_lines l JOIN line_fields f ON f.source = 'curve' AND f.line_id = l.line_id
WHERE kind = 'gas' AND dates[1] IS NOT NULL AND numbers[2] IS NOT NULL
GROUP BY curve_name, as_of, dates[1]
