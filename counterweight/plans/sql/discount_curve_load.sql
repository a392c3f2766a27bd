SELECT curve_name, as_of, dates[1] AS pillar_date,
    (row_number() OVER (PARTITION BY curve_name, as_of ORDER BY dates[1]) - 1)::INT AS pillar_no,
    first(numbers[2] ORDER BY received_at DESC, l.line_id DESC) AS discount_factor
FROM curve_lines l JOIN line_fields f ON f.source = 'curve' AND f.line_id = l.line_id
WHERE kind = 'discount' AND dates[1] >= as_of AND numbers[2] > 0
GROUP BY curve_name, as_of, dates[1]
