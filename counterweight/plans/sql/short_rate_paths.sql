SELECT counterparty, path_id, step, usd_rate, eur_rate FROM market_paths
