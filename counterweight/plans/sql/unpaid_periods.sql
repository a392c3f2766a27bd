SELECT c.* REPLACE (IF(leg = 'fixed', c.amount, coalesce(f.amount, 0)) AS amount)
FROM swap_cashflows c
LEFT JOIN coupon_fixings f ON f.trade_id = c.trade_id AND f.period_no = c.period_no
WHERE c.pay_date > DATE '2020-04-07'
