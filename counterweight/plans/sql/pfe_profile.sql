SELECT batch_key, counterparty, step, t, n_paths, plain[r] AS pfe, secured[r] AS pfe_coll FROM step_exposures
