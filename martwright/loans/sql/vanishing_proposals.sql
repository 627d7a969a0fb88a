SELECT snapshot_name, propno, count(*) AS lost_rows
FROM prior_snapshots
ANTI JOIN (${transaction_proposals}) USING (snapshot_name, propno)
WHERE propno IN (${listed_proposals})
    AND snapshot_name IN ('remark', 'scan', 'deferral', 'deviation', 'referee')
GROUP BY ALL
