SELECT batch_key, counterparty, step, count(*) AS n_paths,
    count(*) FILTER (transfer > 0.005) AS n_calls, count(*) FILTER (transfer < -0.005) AS n_returns,
    avg(greatest(transfer, 0)) AS mean_inflow, avg(greatest(-transfer, 0)) AS mean_outflow,
    list_sort(list(greatest(-held, 0)))[(95 * (n_paths - 1) + 99) // 100 + 1] AS posted_95
FROM collateral_ledger GROUP BY batch_key, counterparty, step
