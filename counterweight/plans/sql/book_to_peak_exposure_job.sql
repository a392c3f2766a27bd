SELECT counterparty, count(*) AS n_steps, max(npv_today) AS npv_today, max(ee) AS peak_ee, max(ee_coll) AS peak_ee_coll,
    max(pfe) AS peak_pfe, max(pfe_coll) AS peak_pfe_coll, first(grid_date ORDER BY pfe DESC, step) AS peak_date
FROM exposure_profiles
JOIN (SELECT counterparty, max(npv) AS npv_today FROM exposure_cube_job WHERE step = 0 GROUP BY ALL) USING (counterparty)
GROUP BY counterparty
