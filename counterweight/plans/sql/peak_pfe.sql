SELECT batch_key, counterparty, max(pfe) AS peak_pfe, first(step ORDER BY pfe DESC, step) AS peak_step,
    max(pfe_coll) AS peak_pfe_coll, first(step ORDER BY pfe_coll DESC, step) AS peak_step_coll
FROM pfe_profile GROUP BY ALL
