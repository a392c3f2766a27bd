SELECT * EXCLUDE (threshold) FROM threshold_ledgers WHERE threshold = -1
