SELECT
    grain,
    date_trunc(grain, order_date)::DATE AS period_start,
    count(*) AS order_count,
    count(DISTINCT user_id) AS customers
FROM (SELECT *, unnest(['day', 'month', 'year']) AS grain FROM raw_orders)
WHERE order_date IS NOT NULL AND user_id IS NOT NULL
GROUP BY 1, 2
