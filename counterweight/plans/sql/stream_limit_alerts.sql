SELECT batch_key, counterparty, path_id, credit_limit, min(step) AS first_step, count(DISTINCT step) AS n_steps,
    max(coll_exp) AS worst_coll_exp
FROM valid_records JOIN csa_terms_in_force USING (counterparty)
WHERE coll_exp > credit_limit GROUP BY ALL
