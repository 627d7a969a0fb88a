SELECT
    order_id,
    count(*) AS payments,
    sum(if(payment_method = 'credit_card', amount, 0))::DECIMAL(18, 2) AS credit_card_amount,
    sum(if(payment_method = 'coupon', amount, 0))::DECIMAL(18, 2) AS coupon_amount,
    sum(if(payment_method = 'bank_transfer', amount, 0))::DECIMAL(18, 2) AS bank_transfer_amount,
    sum(if(payment_method = 'gift_card', amount, 0))::DECIMAL(18, 2) AS gift_card_amount,
    sum(amount)::DECIMAL(18, 2) AS amount
FROM (${stage_payments})
WHERE order_id IS NOT NULL
GROUP BY order_id
