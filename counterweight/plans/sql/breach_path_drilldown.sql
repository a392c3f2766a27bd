WITH worst AS (
    SELECT batch_key, counterparty, first_step, credit_limit, worst_pfe_coll, min(step) AS worst_step
    FROM limit_breaches JOIN pfe_profile USING (batch_key, counterparty)
    WHERE step BETWEEN first_step AND last_step AND pfe_coll = worst_pfe_coll GROUP BY ALL
), behind AS (
    SELECT batch_key, counterparty, first_step, credit_limit, worst_step, min(path_id) AS path_id
    FROM worst JOIN record_store_upsert USING (batch_key, counterparty)
    WHERE step = worst_step AND coll_exp = worst_pfe_coll GROUP BY ALL
)
SELECT batch_key, counterparty, first_step, step, worst_step, path_id, time_grid, non_coll_exp, coll_exp,
    coll_exp > credit_limit AS over_limit
FROM behind JOIN record_store_upsert USING (batch_key, counterparty, path_id)
