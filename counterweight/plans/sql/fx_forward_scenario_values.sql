SELECT counterparty, path_id, step, count(*) AS n_forwards, sum(npv) AS npv, sum(static_npv) AS static_npv
FROM forward_trade_values GROUP BY ALL
