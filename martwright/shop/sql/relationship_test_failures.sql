SELECT 'orders' AS model, 'customer_id' AS column_name, id AS row_id, user_id AS missing_key
FROM raw_orders
WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM raw_customers)
UNION ALL
SELECT 'stg_payments', 'order_id', id, order_id
FROM raw_payments
WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT id FROM raw_orders)
