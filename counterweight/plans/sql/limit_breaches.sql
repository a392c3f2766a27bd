WITH steps AS (
    SELECT *, row_number() OVER (PARTITION BY batch_key, counterparty ORDER BY step) AS position
    FROM pfe_profile JOIN csa_terms_in_force USING (counterparty)
), breaches AS (
    SELECT *, position - row_number() OVER (PARTITION BY batch_key, counterparty ORDER BY step) AS island
    FROM steps WHERE pfe_coll > credit_limit
)
SELECT batch_key, counterparty, min(step) AS first_step, max(step) AS last_step, arg_min(t, step) AS first_t,
    arg_max(t, step) AS last_t, count(*) AS n_steps, credit_limit, max(pfe_coll) AS worst_pfe_coll
FROM breaches GROUP BY batch_key, counterparty, credit_limit, island
