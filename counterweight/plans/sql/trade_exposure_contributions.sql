WITH peaks AS (
    SELECT counterparty, first(step ORDER BY net_ee DESC, step) AS step FROM netting_benefit_profile GROUP BY counterparty
)
SELECT trade_id, counterparty, step AS peak_step, avg(IF(npv > 0, coalesce(value, 0), 0)) AS contribution,
    avg(greatest(npv - coalesce(value, 0), 0)) AS ee_without
FROM trade_maturities
JOIN peaks USING (counterparty)
JOIN netting_set_values USING (counterparty, step)
LEFT JOIN trade_values USING (trade_id, counterparty, path_id, step)
WHERE is_live GROUP BY ALL
