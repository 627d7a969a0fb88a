WITH mart AS (${orders_mart})
SELECT 'stg_payments' AS model, 'payment_id' AS column_name, order_id, amount
FROM (${stage_payments})
WHERE payment_id IS NULL
UNION ALL
SELECT 'orders', column_name, order_id, amount
FROM (
    SELECT 'order_id' AS column_name, * FROM mart WHERE order_id IS NULL
    UNION ALL SELECT 'customer_id', * FROM mart WHERE customer_id IS NULL
    UNION ALL SELECT 'amount', * FROM mart WHERE amount IS NULL
    UNION ALL SELECT 'credit_card_amount', * FROM mart WHERE credit_card_amount IS NULL
    UNION ALL SELECT 'coupon_amount', * FROM mart WHERE coupon_amount IS NULL
    UNION ALL SELECT 'bank_transfer_amount', * FROM mart WHERE bank_transfer_amount IS NULL
    UNION ALL SELECT 'gift_card_amount', * FROM mart WHERE gift_card_amount IS NULL
)
