SELECT model, 'status' AS column_name, status AS bad_value, count(*) AS n_records
FROM (
    SELECT 'stg_orders' AS model, status FROM (${stage_orders})
    UNION ALL SELECT 'orders', status FROM (${orders_mart})
)
WHERE status NOT IN ('placed', 'shipped', 'completed', 'return_pending', 'returned')
GROUP BY ALL
UNION ALL
SELECT 'stg_payments', 'payment_method', payment_method, count(*)
FROM (${stage_payments})
WHERE payment_method NOT IN ('credit_card', 'coupon', 'bank_transfer', 'gift_card')
GROUP BY ALL
