SELECT origin, batch_key, count(*) AS n_rows, count(DISTINCT counterparty) AS n_counterparties,
    sum(greatest(non_coll_exp, 0)) AS total_exposure, sum(greatest(coll_exp, 0)) AS total_exposure_coll
FROM (
    SELECT 'log' AS origin, batch_key, counterparty, non_coll_exp, coll_exp FROM valid_records
    UNION ALL
    SELECT 'text', run_name, counterparty, npv, npv_coll FROM text_cube_load
) GROUP BY ALL
