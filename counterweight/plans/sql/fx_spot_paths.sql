SELECT counterparty, path_id, step, fx_spot FROM market_paths
