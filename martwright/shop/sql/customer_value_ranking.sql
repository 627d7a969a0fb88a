SELECT
    customer_id,
    customer_lifetime_value,
    row_number() OVER by_value AS value_rank,
    (1 + 10 * (row_number() OVER by_value - 1) // count(*) OVER ())::INT AS decile,
    (sum(customer_lifetime_value) OVER by_value)::DECIMAL(18, 2) AS cumulative_value
FROM (${customers_mart})
WHERE customer_lifetime_value IS NOT NULL
WINDOW by_value AS (ORDER BY customer_lifetime_value DESC, customer_id)
