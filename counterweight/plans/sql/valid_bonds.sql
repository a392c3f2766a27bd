SELECT * FROM bonds
WHERE isfinite(face) AND face > 0 AND isfinite(redemption) AND redemption > 0 AND issue_date < maturity
    AND calendar_name IN (SELECT calendar_name FROM holidays)
    AND (kind = 'zero' OR (kind = 'fixed' AND isfinite(coupon) OR kind = 'floating' AND isfinite(spread))
        AND coupon_months BETWEEN 1 AND 12
        AND day_count IN ('act_360', 'act_365f', 'act_act_isda', 'act_act_bond', 'thirty_360', 'thirty_e_360'))
