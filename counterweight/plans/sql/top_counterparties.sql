SELECT batch_key, (row_number() OVER by_size)::INT AS place, counterparty, peak_pfe, peak_pfe_coll,
    peak_pfe_coll / nullif(sum(peak_pfe_coll) OVER batch, 0) AS batch_share,
    sum(peak_pfe_coll) OVER by_size / nullif(sum(peak_pfe_coll) OVER batch, 0) AS running_share
FROM peak_pfe p
WINDOW batch AS (PARTITION BY batch_key), by_size AS (PARTITION BY batch_key ORDER BY peak_pfe_coll DESC, counterparty)
QUALIFY place <= 20
