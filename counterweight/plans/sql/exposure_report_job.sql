SELECT *, max(pfe) OVER whole AS peak_pfe, max(pfe_coll) OVER whole AS peak_pfe_coll
FROM (
    SELECT counterparty, run_name, step, t, count(*) AS n_paths,
        avg(greatest(npv, 0)) AS ee, avg(greatest(npv_coll, 0)) AS ee_coll,
        list_sort(list(greatest(npv, 0)))[(95 * (n_paths - 1) + 99) // 100 + 1] AS pfe,
        list_sort(list(greatest(npv_coll, 0)))[(95 * (n_paths - 1) + 99) // 100 + 1] AS pfe_coll
    FROM text_cube_load GROUP BY counterparty, run_name, step, t
)
WINDOW whole AS (PARTITION BY counterparty, run_name)
