SELECT propno, deferral.*
FROM prior_snapshots
ANTI JOIN (${refreshed_proposals}) USING (propno)
WHERE snapshot_name = 'deferral'
UNION
SELECT *, TIMESTAMP '2024-06-15 10:00:00'
FROM (${deferral_rows})
WHERE propno IN (${refreshed_proposals})
