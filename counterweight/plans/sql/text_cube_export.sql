SELECT batch_key, counterparty, path_id, count(*) AS n_steps,
    '[' || string_agg(printf('[%.6f %.6f]', non_coll_exp, coll_exp), chr(10) || ' ' ORDER BY step) || ']' AS matrix_text
FROM record_store_upsert SEMI JOIN (SELECT * FROM cube_completeness WHERE is_complete) USING (batch_key, counterparty)
GROUP BY ALL
