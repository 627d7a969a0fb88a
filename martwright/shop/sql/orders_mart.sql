SELECT o.*, p.* EXCLUDE (order_id, payments)
FROM (${stage_orders}) o
LEFT JOIN (${payments_by_order}) p USING (order_id)
