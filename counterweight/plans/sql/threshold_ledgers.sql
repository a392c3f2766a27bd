-- The collateral ledger of every stored path, under its own thresholds (-1) and three trial values.
WITH RECURSIVE cells AS MATERIALIZED (
    SELECT threshold, batch_key, counterparty, path_id, step, non_coll_exp AS npv,
        dense_rank() OVER (ORDER BY threshold, batch_key, counterparty, path_id) AS path,
        row_number() OVER (PARTITION BY threshold, batch_key, counterparty, path_id ORDER BY step) AS position,
        coalesce(ia2 - ia1, 0) AS independent, npv + coalesce(ia2, 0) - coalesce(ia1, 0) AS v,
        greatest(v - coalesce(nullif(threshold, -1), threshold2, 100000), 0)
            - greatest(-v - coalesce(nullif(threshold, -1), threshold1, 100000), 0) AS required,
        coalesce(mta1, 25000) AS mta1, coalesce(mta2, 25000) AS mta2, coalesce(rounding, 5000) AS unit,
        coalesce(opening_balance, 100000) AS opening
    FROM record_store_upsert LEFT JOIN csa_terms_in_force USING (counterparty),
        unnest([-1, 0, 100000, 1000000]::BIGINT[]) trials(threshold)
), walk AS (
    SELECT path, position, 0::DOUBLE AS transfer, opening AS held, npv - opening AS npv_coll, independent + opening AS balance
    FROM cells WHERE position = 1
    UNION ALL
    SELECT path, position, transfer, balance + least(transfer, 0), v - (balance + least(transfer, 0)), balance + transfer
    FROM (
        SELECT c.*, balance, required - balance AS due,
            CASE WHEN due > 0 AND due < mta2 OR due < 0 AND -due < mta1 THEN 0
                WHEN unit = 0 THEN due ELSE ceil(due / unit) * unit END AS transfer
        FROM walk w JOIN cells c ON c.path = w.path AND c.position = w.position + 1
    )
)
SELECT threshold, batch_key, counterparty, path_id, step, npv, transfer, held, npv_coll
FROM cells JOIN walk USING (path, position)
