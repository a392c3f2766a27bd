SELECT counterparty, terms_id, valid_from,
    IF(isfinite(ia1) AND ia1 >= 0, ia1, 0) AS ia1,
    IF(isfinite(ia2) AND ia2 >= 0, ia2, 0) AS ia2,
    IF(isfinite(threshold1) AND threshold1 >= 0, threshold1, 100000) AS threshold1,
    IF(isfinite(threshold2) AND threshold2 >= 0, threshold2, 100000) AS threshold2,
    IF(isfinite(mta1) AND mta1 >= 0, mta1, 25000) AS mta1,
    IF(isfinite(mta2) AND mta2 >= 0, mta2, 25000) AS mta2,
    IF(isfinite(rounding) AND rounding >= 0, rounding, 5000) AS rounding,
    IF(isfinite(opening_balance), opening_balance, 100000) AS opening_balance,
    IF(isfinite(credit_limit) AND credit_limit >= 0, credit_limit, NULL) AS credit_limit
FROM csa_terms
WHERE valid_from <= DATE '2020-04-07'
QUALIFY row_number() OVER (PARTITION BY counterparty ORDER BY valid_from DESC, terms_id DESC) = 1
