WITH carried AS (
    SELECT propno, scan.*
    FROM prior_snapshots
    WHERE snapshot_name = 'scan' AND propno IS NOT NULL AND propno NOT IN (${refreshed_proposals})
),
in_source AS (${scan_rows}),
missing AS (FROM in_source EXCEPT FROM carried),
outdated AS (FROM carried EXCEPT FROM in_source)
SELECT *
FROM (
    SELECT
        propno,
        (SELECT count(*) FROM missing m WHERE m.propno = c.propno) AS missing_rows,
        (SELECT count(*) FROM outdated o WHERE o.propno = c.propno) AS outdated_rows,
        NOT EXISTS (FROM in_source s WHERE s.propno = c.propno) AS purged
    FROM (SELECT DISTINCT propno FROM carried) c
)
WHERE missing_rows > 0 OR outdated_rows > 0
