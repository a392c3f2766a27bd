SELECT batch_key, time_bucket(INTERVAL 15 MINUTE, written_at) AS window_start,
    count(DISTINCT record_id) AS n_records, count(DISTINCT counterparty) AS n_counterparties
FROM valid_records GROUP BY ALL
