WITH keys (model, column_name) AS (
    VALUES
        ('stg_customers', 'customer_id'),
        ('customers', 'customer_id'),
        ('stg_orders', 'order_id'),
        ('orders', 'order_id'),
        ('stg_payments', 'payment_id')
),
declared (model, column_name, test) AS (
    SELECT *, unnest(['unique', 'not_null']) FROM keys
    UNION ALL
    VALUES
        ('orders', 'customer_id', 'not_null'),
        ('orders', 'amount', 'not_null'),
        ('orders', 'credit_card_amount', 'not_null'),
        ('orders', 'coupon_amount', 'not_null'),
        ('orders', 'bank_transfer_amount', 'not_null'),
        ('orders', 'gift_card_amount', 'not_null'),
        ('stg_orders', 'status', 'accepted_values'),
        ('orders', 'status', 'accepted_values'),
        ('stg_payments', 'payment_method', 'accepted_values'),
        ('orders', 'customer_id', 'relationships')
),
failure (model, column_name, test) AS (
    SELECT model, column_name, 'unique' FROM (${unique_test_failures})
    UNION ALL SELECT model, column_name, 'not_null' FROM (${not_null_test_failures})
    UNION ALL SELECT 'stg_orders', 'order_id', 'not_null' FROM raw_orders WHERE id IS NULL
    UNION ALL SELECT 'stg_customers', 'customer_id', 'not_null' FROM raw_customers WHERE id IS NULL
    UNION ALL SELECT 'customers', 'customer_id', 'not_null' FROM raw_customers WHERE id IS NULL
    UNION ALL SELECT model, column_name, 'accepted_values' FROM (${accepted_values_test_failures})
    UNION ALL SELECT model, column_name, 'relationships' FROM (${relationship_test_failures})
)
SELECT d.*, count(f.test) AS failures, count(f.test) = 0 AS passed
FROM declared d
LEFT JOIN failure f USING (model, column_name, test)
GROUP BY ALL
