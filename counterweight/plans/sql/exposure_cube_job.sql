WITH RECURSIVE cells AS MATERIALIZED (
    SELECT counterparty, path_id, step, t, npv, coalesce(ia2 - ia1, 0) AS independent,
        npv + coalesce(ia2, 0) - coalesce(ia1, 0) AS v,
        greatest(v - coalesce(threshold2, 100000), 0) - greatest(-v - coalesce(threshold1, 100000), 0) AS required,
        coalesce(mta1, 25000) AS mta1, coalesce(mta2, 25000) AS mta2, coalesce(rounding, 5000) AS unit,
        coalesce(opening_balance, 100000) AS opening
    FROM netting_set_values LEFT JOIN csa_terms_in_force USING (counterparty)
), walk AS (
    SELECT counterparty, path_id, step, t, npv, npv - opening AS npv_coll, independent + opening AS balance
    FROM cells WHERE step = 0
    UNION ALL
    SELECT counterparty, path_id, step, t, npv, v - (balance + least(transfer, 0)), balance + transfer
    FROM (
        SELECT c.*, balance, required - balance AS due,
            CASE WHEN due > 0 AND due < mta2 OR due < 0 AND -due < mta1 THEN 0
                WHEN unit = 0 THEN due ELSE ceil(due / unit) * unit END AS transfer
        FROM walk w JOIN cells c ON c.counterparty = w.counterparty AND c.path_id = w.path_id AND c.step = w.step + 1
    )
)
SELECT * EXCLUDE (balance) FROM walk
