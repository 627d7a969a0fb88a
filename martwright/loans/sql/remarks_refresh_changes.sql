WITH stored AS (SELECT propno, remark.* FROM prior_snapshots WHERE snapshot_name = 'remark'),
refreshed AS (${document_remarks_refresh})
SELECT 'insert' AS change_type, * FROM (FROM refreshed EXCEPT FROM stored)
UNION ALL
SELECT 'delete', * FROM (FROM stored EXCEPT FROM refreshed)
