WITH snapshots (snapshot_name, flow) AS (
    VALUES
        ('remark', NULL),
        ('scan', 'standard'),
        ('deferral', 'standard'),
        ('deviation', 'standard'),
        ('referee', 'bureau')
),
classed AS (
    SELECT
        snapshot_name,
        propno IS NULL AS null_key,
        CASE
            WHEN enquiries > 0 THEN 'prospect'
            WHEN propno IN (${listed_proposals}) THEN 'listed'
            ELSE 'carried'
        END AS fate
    FROM prior_snapshots
    JOIN snapshots USING (snapshot_name)
    LEFT JOIN (${current_month_prospects}) USING (flow, propno)
)
SELECT
    snapshot_name,
    count(fate) AS prior_rows,
    count(*) FILTER (fate = 'prospect') AS prospect_rows,
    count(*) FILTER (fate = 'listed') AS listed_rows,
    count(*) FILTER (fate = 'carried') AS carried_rows,
    count(*) FILTER (null_key) AS null_key_rows
FROM snapshots
LEFT JOIN classed USING (snapshot_name)
GROUP BY snapshot_name
