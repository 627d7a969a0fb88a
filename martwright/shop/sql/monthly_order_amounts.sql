SELECT date_trunc('month', order_date)::DATE AS month_start, list(amount ORDER BY amount) AS amounts
FROM (${orders_mart})
WHERE order_date IS NOT NULL AND amount IS NOT NULL
GROUP BY 1
