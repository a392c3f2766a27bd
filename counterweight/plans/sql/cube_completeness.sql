WITH cubes AS (
    SELECT batch_key, counterparty, count(*) AS n_cells, count(DISTINCT path_id) AS n_paths, count(DISTINCT step) AS n_steps
    FROM record_store_upsert GROUP BY ALL
), paths AS (
    SELECT batch_key, counterparty, path_id, count(*) AS length FROM record_store_upsert GROUP BY ALL
)
SELECT batch_key, counterparty, n_cells, n_paths, n_steps, n_paths * n_steps - n_cells AS missing_cells,
    count(*) FILTER (length < n_steps) AS short_paths, n_paths * n_steps = n_cells AS is_complete
FROM cubes JOIN paths USING (batch_key, counterparty) GROUP BY ALL
