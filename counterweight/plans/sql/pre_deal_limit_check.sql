-- One whole ledger for each proposal with its standing book, and one for that book alone.
WITH RECURSIVE new_lines AS (
    SELECT DISTINCT line_id AS trade_id FROM instrument_lines WHERE received_at >= DATE '2020-04-07'
), proposals AS (
    SELECT trade_id, counterparty
    FROM trade_maturities SEMI JOIN new_lines USING (trade_id) SEMI JOIN valuation_grid USING (counterparty)
    WHERE is_live
), standing AS (
    SELECT counterparty, path_id, step, sum((value * 1e9)::HUGEINT) AS billionths
    FROM trade_values ANTI JOIN new_lines USING (trade_id) GROUP BY ALL
), cells AS MATERIALIZED (
    SELECT trade_id, counterparty, is_taken, path_id, step, coalesce(ia2 - ia1, 0) AS independent,
        (coalesce(billionths, 0) + IF(is_taken, coalesce(value, 0) * 1e9, 0)::HUGEINT) / 1e9 AS npv,
        npv + coalesce(ia2, 0) - coalesce(ia1, 0) AS v,
        greatest(v - coalesce(threshold2, 100000), 0) - greatest(-v - coalesce(threshold1, 100000), 0) AS required,
        coalesce(mta1, 25000) AS mta1, coalesce(mta2, 25000) AS mta2, coalesce(rounding, 5000) AS unit,
        coalesce(opening_balance, 100000) AS opening
    FROM (SELECT *, unnest([false, true]) AS is_taken FROM proposals)
    JOIN market_paths USING (counterparty)
    LEFT JOIN standing USING (counterparty, path_id, step)
    LEFT JOIN trade_values USING (trade_id, counterparty, path_id, step)
    LEFT JOIN csa_terms_in_force USING (counterparty)
), walk AS (
    SELECT trade_id, is_taken, path_id, step, npv - opening AS npv_coll, independent + opening AS balance
    FROM cells WHERE step = 0
    UNION ALL
    SELECT trade_id, is_taken, path_id, step, v - (balance + least(transfer, 0)), balance + transfer
    FROM (
        SELECT c.*, balance, required - balance AS due,
            CASE WHEN due > 0 AND due < mta2 OR due < 0 AND -due < mta1 THEN 0
                WHEN unit = 0 THEN due ELSE ceil(due / unit) * unit END AS transfer
        FROM walk w JOIN cells c
            ON c.trade_id = w.trade_id AND c.is_taken = w.is_taken AND c.path_id = w.path_id AND c.step = w.step + 1
    )
), profiles AS (
    SELECT trade_id, is_taken, list_sort(list(greatest(npv_coll, 0)))[(95 * (count(*) - 1) + 99) // 100 + 1] AS pfe
    FROM walk GROUP BY trade_id, is_taken, step
)
SELECT trade_id, counterparty, max(pfe) FILTER (NOT is_taken) AS pfe_before, max(pfe) FILTER (is_taken) AS pfe_after,
    credit_limit, credit_limit - pfe_after AS headroom
FROM profiles JOIN proposals USING (trade_id) LEFT JOIN csa_terms_in_force USING (counterparty)
GROUP BY trade_id, counterparty, credit_limit
