SELECT
    c.id AS customer_id,
    c.first_name,
    c.last_name,
    min(o.order_date) AS first_order,
    max(o.order_date) AS most_recent_order,
    nullif(count(DISTINCT o.id), 0) AS number_of_orders,
    sum(p.amount * 0.01)::DECIMAL(18, 2) AS customer_lifetime_value
FROM raw_customers c
LEFT JOIN raw_orders o ON o.user_id = c.id
LEFT JOIN raw_payments p ON p.order_id = o.id
GROUP BY ALL
