SELECT *, lag(batch_key) OVER by_time AS previous_batch, lag(peak_pfe) OVER by_time AS previous_peak,
    peak_pfe / nullif(previous_peak, 0) AS peak_ratio
FROM (SELECT batch_key, counterparty, min(first_written) AS started_at, max(plain[r]) AS peak_pfe FROM step_exposures GROUP BY ALL)
WINDOW by_time AS (PARTITION BY counterparty ORDER BY started_at, batch_key)
