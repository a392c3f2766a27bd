SELECT counterparty, fixing_date, count(*) AS n_coupons, sum(signed_notional) AS net_notional,
    sum(abs(signed_notional)) AS gross_notional
FROM swap_cashflows WHERE fixing_date >= DATE '2020-04-07' GROUP BY ALL
