SELECT counterparty, step, grid_date, avg(coalesce(gross, 0)) AS gross_ee, avg(exposure) AS net_ee
FROM netting_set_values
LEFT JOIN (SELECT counterparty, path_id, step, sum(greatest(value, 0)) AS gross FROM trade_values GROUP BY ALL)
    USING (counterparty, path_id, step)
GROUP BY ALL
