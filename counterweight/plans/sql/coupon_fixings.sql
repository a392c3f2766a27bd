SELECT trade_id, period_no, counterparty, c.fixing_date, pay_date, rate, f.fixing_date AS rate_date,
    (c.fixing_date - f.fixing_date)::INT AS age_days, signed_notional * rate * year_fraction AS amount
FROM (SELECT * FROM swap_cashflows WHERE fixing_date <= DATE '2020-04-07' AND pay_date > DATE '2020-04-07') c
ASOF LEFT JOIN (SELECT * FROM fixing_load WHERE index_name = 'USD3M') f ON c.fixing_date >= f.fixing_date
