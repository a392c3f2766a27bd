SELECT batch_key, counterparty, step, n_paths, list_avg(plain) AS ee, list_avg(secured) AS ee_coll,
    plain[r] AS pfe, secured[r] AS pfe_coll
FROM step_exposures
