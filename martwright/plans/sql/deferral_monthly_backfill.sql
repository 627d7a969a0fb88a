WITH runs AS (
    SELECT propno, TIMESTAMP '2024-06-15 10:00:00' AS run_time FROM (${listed_proposals})
    UNION ALL
    SELECT propno, date_trunc('month', enquiry_completed_date) + INTERVAL '14 days 10 hours'
    FROM proposal_feeds
    WHERE feed = 'enquiry'
        AND strftime(enquiry_completed_date, '%Y-%m') BETWEEN '2024-01' AND '2024-06'
        AND propno NOT IN (
            SELECT propno FROM proposal_feeds WHERE feed = 'details' AND source_from = 'DIYA'
        )
),
last_runs AS (SELECT propno, max(run_time) AS run_time FROM runs GROUP BY propno)
SELECT propno, deferral.*
FROM prior_snapshots
ANTI JOIN last_runs USING (propno)
WHERE snapshot_name = 'deferral'
UNION
SELECT * FROM (${deferral_rows}) JOIN last_runs USING (propno)
