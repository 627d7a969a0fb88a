WITH dated AS (
    SELECT
        *,
        date_trunc('month', min(order_date) OVER (PARTITION BY customer_id))::DATE AS cohort_month
    FROM (${orders_mart})
    WHERE order_date IS NOT NULL AND customer_id IN (SELECT id FROM raw_customers)
),
cohorts AS (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM dated GROUP BY 1)
SELECT
    cohort_month,
    date_diff('month', cohort_month, order_date)::INT AS months_since,
    cohort_size,
    count(DISTINCT customer_id) AS active_customers,
    count(DISTINCT customer_id) / cohort_size AS retention,
    coalesce(sum(amount), 0)::DECIMAL(18, 2) AS revenue
FROM dated
JOIN cohorts USING (cohort_month)
GROUP BY 1, 2, 3
