SELECT index_name, dates[1] AS fixing_date, first(numbers[2] ORDER BY received_at DESC, l.line_id DESC) / 100 AS rate,
    count(DISTINCT l.line_id) AS n_versions
FROM fixing_lines l JOIN line_fields f ON f.source = 'fixing' AND f.line_id = l.line_id
WHERE dates[1] IS NOT NULL AND numbers[2] IS NOT NULL
GROUP BY index_name, dates[1]
