-- The sorted exposures of each step of each stored cube, and the rank of their 95% quantile.
SELECT batch_key, counterparty, step, max(time_grid) AS t, count(*) AS n_paths, min(written_at) AS first_written,
    list_sort(list(greatest(non_coll_exp, 0))) AS plain, list_sort(list(greatest(coll_exp, 0))) AS secured,
    (95 * (n_paths - 1) + 99) // 100 + 1 AS r
FROM record_store_upsert GROUP BY batch_key, counterparty, step
