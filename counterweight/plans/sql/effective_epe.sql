SELECT batch_key, counterparty,
    sum(w * ee) / nullif(sum(w), 0) AS epe, sum(w * ee_coll) / nullif(sum(w), 0) AS epe_coll,
    sum(w1 * high) / nullif(sum(w1), 0) AS effective_epe, sum(w1 * high_coll) / nullif(sum(w1), 0) AS effective_epe_coll
FROM (
    SELECT *, greatest(t - lag(t, 1, t) OVER by_step, 0) AS w,
        greatest(least(t, 1) - least(lag(t, 1, t) OVER by_step, 1), 0) AS w1,
        max(ee) OVER by_step AS high, max(ee_coll) OVER by_step AS high_coll
    FROM expected_exposure WINDOW by_step AS (PARTITION BY batch_key, counterparty ORDER BY step)
) GROUP BY ALL
