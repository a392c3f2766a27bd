SELECT trade_id, counterparty,
    coalesce(sum(amount * p.df) FILTER (leg = 'fixed'), 0) AS fixed_leg,
    coalesce(sum(IF(fixing_date > DATE '2020-04-07', signed_notional * (s.df - p.df), amount * p.df))
        FILTER (leg = 'floating'), 0) AS floating_leg,
    fixed_leg + floating_leg AS npv
FROM unpaid_periods
JOIN factors_today p ON p.currency = 'USD' AND p.day = pay_date
LEFT JOIN factors_today s ON s.currency = 'USD' AND s.day = accrual_start
GROUP BY trade_id, counterparty
