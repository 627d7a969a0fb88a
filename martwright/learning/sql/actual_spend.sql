SELECT
    customer_id,
    coalesce(sum(amount) FILTER (order_date BETWEEN '2024-04-01' AND '2024-06-30'), 0)
        ::DECIMAL(18, 2) AS actual_spend
FROM (${orders_mart})
WHERE customer_id IN (SELECT id FROM raw_customers)
GROUP BY customer_id
HAVING min(order_date) < '2024-04-01'
