SELECT batch_key, counterparty, threshold, max(ee) AS peak_ee_coll, max(pfe) AS peak_pfe_coll, sum(moves)::BIGINT AS n_transfers
FROM (
    SELECT batch_key, counterparty, threshold, avg(greatest(npv_coll, 0)) AS ee,
        list_sort(list(greatest(npv_coll, 0)))[(95 * (count(*) - 1) + 99) // 100 + 1] AS pfe,
        count(*) FILTER (abs(transfer) > 0.005) AS moves
    FROM threshold_ledgers WHERE threshold >= 0 GROUP BY batch_key, counterparty, threshold, step
) GROUP BY ALL
