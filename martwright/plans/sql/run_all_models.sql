SELECT
    'stg_customers' AS model,
    'view' AS kind,
    count(*) AS row_count,
    count(DISTINCT customer_id) AS key_count
FROM (${stage_customers})
UNION ALL
SELECT 'stg_orders', 'view', count(*), count(DISTINCT order_id) FROM (${stage_orders})
UNION ALL
SELECT 'stg_payments', 'view', count(*), count(DISTINCT payment_id) FROM (${stage_payments})
UNION ALL
SELECT 'customers', 'table', count(*), count(DISTINCT customer_id) FROM (${customers_mart})
UNION ALL
SELECT 'orders', 'table', count(*), count(DISTINCT order_id) FROM (${orders_mart})
UNION ALL
SELECT 'remark', 'table', count(*), count(DISTINCT propno) FROM (${document_remarks_refresh})
UNION ALL
SELECT 'scan', 'table', count(*), count(DISTINCT propno) FROM (${document_scan_refresh})
UNION ALL
SELECT 'deferral', 'table', count(*), count(DISTINCT propno) FROM (${deferral_refresh})
UNION ALL
SELECT 'deviation', 'table', count(*), count(DISTINCT propno) FROM (${deviation_refresh})
UNION ALL
SELECT 'referee', 'table', count(*), count(DISTINCT propno) FROM (${customer_reference_refresh})
