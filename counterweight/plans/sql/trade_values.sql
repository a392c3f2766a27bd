SELECT trade_id, counterparty, path_id, step, fixed_leg + floating_leg AS value FROM swap_trade_values
UNION ALL
SELECT trade_id, counterparty, path_id, step, npv FROM forward_trade_values
