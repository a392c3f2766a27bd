SELECT curve_name, as_of, horizon_months, exp(y0 - forward * (horizon_months / 12 - t0)) AS discount_factor,
    discount_factor ^ (-12 / horizon_months) - 1 AS zero_rate, forward AS forward_rate
FROM curve_segments, unnest([1, 3, 6, 12, 24, 36, 60, 84, 120, 240, 360, 600]) h(horizon_months)
WHERE horizon_months / 12 >= t0 AND horizon_months / 12 < until
