SELECT
    CASE
        WHEN p.order_id IS NULL THEN 'no_order'
        WHEN o.id IS NULL THEN 'unknown_order'
        WHEN o.user_id IS NULL THEN 'no_customer'
        WHEN c.id IS NULL THEN 'unknown_customer'
        ELSE 'counted'
    END AS outcome,
    coalesce(payment_method IN ('credit_card', 'coupon', 'bank_transfer', 'gift_card'), false)
        AS known_method,
    count(*) AS payments,
    count(*) - count(amount) AS null_amounts,
    coalesce(sum(amount * 0.01), 0)::DECIMAL(18, 2) AS dollars
FROM raw_payments p
LEFT JOIN raw_orders o ON o.id = p.order_id
LEFT JOIN raw_customers c ON c.id = o.user_id
GROUP BY ALL
