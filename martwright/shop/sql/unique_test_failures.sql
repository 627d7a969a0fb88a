SELECT model, column_name, key_value, count(*) AS n_records
FROM (
    SELECT 'stg_customers', 'customer_id', customer_id FROM (${stage_customers})
    UNION ALL SELECT 'customers', 'customer_id', customer_id FROM (${customers_mart})
    UNION ALL SELECT 'stg_orders', 'order_id', order_id FROM (${stage_orders})
    UNION ALL SELECT 'orders', 'order_id', order_id FROM (${orders_mart})
    UNION ALL SELECT 'stg_payments', 'payment_id', payment_id FROM (${stage_payments})
) AS tested (model, column_name, key_value)
WHERE key_value IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
