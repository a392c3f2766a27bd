SELECT batch_key, counterparty, path_id, step, record_id, time_grid, non_coll_exp, coll_exp, written_at
FROM valid_records
QUALIFY row_number() OVER (PARTITION BY batch_key, counterparty, path_id, step ORDER BY written_at DESC, record_id DESC) = 1
