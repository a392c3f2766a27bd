SELECT batch_key, counterparty, step, n_paths, list_avg(plain) AS ee, list_stddev_samp(plain) / sqrt(n_paths) AS ee_error,
    plain[greatest(r - w, 1)] AS pfe_low, plain[r] AS pfe, plain[least(r + w, n_paths)] AS pfe_high
FROM (SELECT *, ceil(1.96 * sqrt(0.0475 * n_paths))::INT AS w FROM step_exposures)
