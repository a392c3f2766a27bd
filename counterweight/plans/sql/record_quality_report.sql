SELECT IF(trim(batch_key, ' ') != '', batch_key, '') AS batch_label, CASE
    WHEN copy > 1 THEN 'repeat'
    WHEN record_id NOT IN (SELECT record_id FROM valid_records) THEN 'invalid'
    WHEN record_id IN (SELECT record_id FROM record_store_upsert) THEN 'kept'
    ELSE 'replaced' END AS status,
    count(*) AS n_rows
FROM (SELECT *, row_number() OVER (PARTITION BY record_id) AS copy FROM exposure_records)
GROUP BY 1, 2
