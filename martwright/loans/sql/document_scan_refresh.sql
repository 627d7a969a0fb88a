SELECT propno, scan.*
FROM prior_snapshots
ANTI JOIN (${refreshed_proposals}) USING (propno)
WHERE snapshot_name = 'scan'
UNION
SELECT * FROM (${scan_rows}) WHERE propno IN (${refreshed_proposals})
