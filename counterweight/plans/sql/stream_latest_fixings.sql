SELECT index_name, fixing_date, rate, lag(fixing_date) OVER by_date AS previous_date, lag(rate) OVER by_date AS previous_rate
FROM fixing_load
WINDOW by_date AS (PARTITION BY index_name ORDER BY fixing_date)
QUALIFY lead(fixing_date) OVER by_date IS NULL
