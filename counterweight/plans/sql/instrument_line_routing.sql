SELECT line_id, file_name, line_no, CASE
    WHEN array_to_string(texts, '') = '' THEN 'blank'
    WHEN texts[1] NOT IN ('IRS', 'FXFWD', 'SWING') THEN 'other'
    WHEN line_id IN (SELECT trade_id FROM swap_book_load) THEN 'swap'
    WHEN line_id IN (SELECT trade_id FROM fx_forward_book_load) THEN 'forward'
    WHEN line_id IN (SELECT trade_id FROM swing_book_load) THEN 'swing'
    WHEN line_id IN (SELECT trade_id FROM legacy_book_load) THEN 'legacy'
    ELSE 'rejected' END AS route
FROM trade_fields
