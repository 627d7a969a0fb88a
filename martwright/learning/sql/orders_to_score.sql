SELECT id AS order_id, MAP {'completed': 0, 'returned': 1, 'return_pending': 1}[status] AS label
FROM raw_orders
WHERE order_date >= '2024-01-01'
