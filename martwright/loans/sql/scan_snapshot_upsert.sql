WITH stored AS (SELECT DISTINCT propno, scan.* FROM prior_snapshots WHERE snapshot_name = 'scan'),
merged AS (${document_scan_refresh}),
counted AS (
    SELECT
        propno,
        (SELECT count(*) FROM stored s WHERE s.propno = k.propno) AS rows_before,
        (SELECT count(*) FROM merged m WHERE m.propno = k.propno) AS rows_after
    FROM (${refreshed_proposals}) k
)
SELECT
    propno,
    CASE
        WHEN rows_before > 0 THEN if(rows_after > 0, 'replace', 'delete')
        ELSE if(rows_after > 0, 'insert', 'none')
    END AS action,
    rows_before,
    rows_after
FROM counted
