SELECT batch_key, counterparty, path_id, step, time_grid AS t, non_coll_exp / 1000 AS npv_thousands,
    coll_exp / 1000 AS npv_coll_thousands
FROM record_store_upsert
QUALIFY dense_rank() OVER (PARTITION BY batch_key, counterparty ORDER BY path_id) <= 30
