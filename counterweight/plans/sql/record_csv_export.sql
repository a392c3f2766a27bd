SELECT batch_key, counterparty, count(*) AS n_cells, min(non_coll_exp) AS least_npv, max(non_coll_exp) AS greatest_npv,
    sum(greatest(coll_exp, 0)) AS total_exposure_coll, max(written_at) AS last_written
FROM record_store_upsert GROUP BY ALL
