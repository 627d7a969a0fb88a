WITH mixed AS (
    SELECT
        concat_ws(
            '+',
            if(credit_card_amount > 0, 'credit_card', NULL),
            if(coupon_amount > 0, 'coupon', NULL),
            if(bank_transfer_amount > 0, 'bank_transfer', NULL),
            if(gift_card_amount > 0, 'gift_card', NULL)
        ) AS methods,
        status IN ('completed', 'return_pending', 'returned') AS was_delivered,
        status IN ('return_pending', 'returned') AS came_back,
        amount
    FROM (${orders_mart})
)
SELECT
    if(methods = '', 'none', methods) AS payment_mix,
    count(*) AS order_count,
    count(*) FILTER (was_delivered) AS delivered,
    count(*) FILTER (came_back) AS returned_orders,
    returned_orders / nullif(delivered, 0) AS return_rate,
    coalesce(sum(amount) FILTER (came_back), 0)::DECIMAL(18, 2) AS returned_amount
FROM mixed
GROUP BY methods
