-- The sum is taken in whole billionths, so that opposite trades cancel exactly.
SELECT counterparty, path_id, step, grid_date, t, coalesce(sum((value * 1e9)::HUGEINT) / 1e9, 0) AS npv,
    greatest(npv, 0) AS exposure
FROM market_paths LEFT JOIN trade_values USING (counterparty, path_id, step)
GROUP BY counterparty, path_id, step, grid_date, t
