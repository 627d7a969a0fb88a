SELECT
    customer_id,
    (DATE '2024-07-01' - most_recent_order)::INT AS recency_days,
    number_of_orders,
    greatest(customer_lifetime_value, 0)::DECIMAL(18, 2) AS lifetime_value
FROM (${customers_mart})
WHERE most_recent_order IS NOT NULL
