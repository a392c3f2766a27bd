SELECT batch_key, counterparty, count(*) AS n_paths,
    list_sort(list(plain))[(95 * (n_paths - 1) + 99) // 100 + 1] AS peak_quantile,
    list_sort(list(secured))[(95 * (n_paths - 1) + 99) // 100 + 1] AS peak_quantile_coll
FROM (
    SELECT batch_key, counterparty, path_id, max(greatest(non_coll_exp, 0)) AS plain, max(greatest(coll_exp, 0)) AS secured
    FROM record_store_upsert GROUP BY ALL
) GROUP BY batch_key, counterparty
