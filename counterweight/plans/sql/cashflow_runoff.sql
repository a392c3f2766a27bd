SELECT g.counterparty, step, grid_date, count(trade_id) AS n_flows, count(DISTINCT trade_id) AS n_swaps,
    coalesce(sum(amount), 0) AS fixed_due,
    coalesce(sum(signed_notional) FILTER (fixing_date <= grid_date), 0) AS running_notional,
    (SELECT count(*) FROM trade_maturities m
        WHERE m.counterparty = g.counterparty AND product = 'forward' AND maturity >= grid_date) AS n_forwards
FROM valuation_grid g LEFT JOIN swap_cashflows c ON c.counterparty = g.counterparty AND pay_date > grid_date
GROUP BY g.counterparty, step, grid_date
