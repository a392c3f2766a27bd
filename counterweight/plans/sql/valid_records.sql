SELECT * FROM exposure_records
WHERE COLUMNS(*) IS NOT NULL
    AND trim(batch_key, ' ') != '' AND isfinite(time_grid) AND isfinite(non_coll_exp) AND isfinite(coll_exp)
