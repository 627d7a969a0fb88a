SELECT propno, scan.* FROM prior_snapshots WHERE snapshot_name = 'scan' AND propno IS NULL
UNION
SELECT *
FROM (${scan_rows})
WHERE propno IN (${refreshed_proposals})
    OR propno IN (SELECT propno FROM prior_snapshots WHERE snapshot_name = 'scan')
