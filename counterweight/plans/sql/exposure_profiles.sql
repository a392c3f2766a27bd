SELECT counterparty, grid_date, step, c.t, count(*) AS n_paths,
    avg(greatest(npv, 0)) AS ee, avg(greatest(npv_coll, 0)) AS ee_coll,
    list_sort(list(greatest(npv, 0)))[(95 * (n_paths - 1) + 99) // 100 + 1] AS pfe,
    list_sort(list(greatest(npv_coll, 0)))[(95 * (n_paths - 1) + 99) // 100 + 1] AS pfe_coll
FROM exposure_cube_job c JOIN valuation_grid USING (counterparty, step)
GROUP BY counterparty, grid_date, step, c.t
