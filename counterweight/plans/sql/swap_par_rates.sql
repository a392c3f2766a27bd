WITH annuities AS (
    SELECT trade_id, coalesce(sum(year_fraction * df) FILTER (leg = 'fixed'), 0) AS annuity
    FROM unpaid_periods JOIN factors_today ON currency = 'USD' AND day = pay_date GROUP BY trade_id
)
SELECT trade_id, strike_percent, annuity,
    floating_leg / nullif(IF(side = 'Payer', notional, -notional) * annuity, 0) AS par_rate,
    par_rate * strike_percent / 100 AS strike,
    IF(strike_percent = 100, 0 * strike, floating_leg - IF(side = 'Payer', notional, -notional) * annuity * strike) AS npv
FROM swap_values_today JOIN annuities USING (trade_id) JOIN swap_book_load USING (trade_id),
    unnest([80, 100, 120]) s(strike_percent)
