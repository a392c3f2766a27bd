SELECT batch_key, counterparty, n_rows, n_writes - n_rows AS n_removed, total_exposure, touched
FROM (
    SELECT batch_key, counterparty, count(*) AS n_rows, sum(greatest(non_coll_exp, 0)) AS total_exposure
    FROM record_store_upsert GROUP BY ALL
) JOIN (
    SELECT batch_key, counterparty, count(DISTINCT record_id) AS n_writes,
        max(written_at)::DATE = (SELECT max(written_at)::DATE FROM valid_records) AS touched
    FROM valid_records GROUP BY batch_key, counterparty
) USING (batch_key, counterparty)
