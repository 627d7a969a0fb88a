SELECT
    order_id,
    customer_id,
    order_date,
    row_number() OVER history AS order_number,
    (order_date - lag(order_date) OVER history)::INT AS days_since_previous,
    (sum(coalesce(amount, 0)) OVER history)::DECIMAL(18, 2) AS value_to_date
FROM (${orders_mart})
WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
WINDOW history AS (PARTITION BY customer_id ORDER BY order_date, order_id)
