WITH months AS (
    SELECT
        date_trunc('month', order_date)::DATE AS month_start,
        count(*) AS order_count,
        count(*) - count(amount) AS unpaid_orders,
        coalesce(sum(credit_card_amount), 0)::DECIMAL(18, 2) AS credit_card_amount,
        coalesce(sum(coupon_amount), 0)::DECIMAL(18, 2) AS coupon_amount,
        coalesce(sum(bank_transfer_amount), 0)::DECIMAL(18, 2) AS bank_transfer_amount,
        coalesce(sum(gift_card_amount), 0)::DECIMAL(18, 2) AS gift_card_amount,
        coalesce(sum(amount), 0)::DECIMAL(18, 2) AS amount
    FROM (${orders_mart})
    WHERE order_date IS NOT NULL
    GROUP BY 1
)
SELECT
    *,
    (amount - credit_card_amount - coupon_amount - bank_transfer_amount - gift_card_amount)
        ::DECIMAL(18, 2) AS other_amount,
    (sum(amount) OVER (ORDER BY month_start))::DECIMAL(18, 2) AS running_amount
FROM months
