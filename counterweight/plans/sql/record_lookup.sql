SELECT path_id, step, batch_key, counterparty, time_grid, non_coll_exp, coll_exp, written_at
FROM record_store_upsert
WHERE batch_key = 'eod-2020-04-06'
QUALIFY counterparty = min(counterparty) OVER ()
