SELECT batch_key, counterparty, step, t, n_paths, list_avg(plain) AS ee, list_avg(secured) AS ee_coll FROM step_exposures
