SELECT propno, referee.*
FROM prior_snapshots
ANTI JOIN (${referee_key_entries}) USING (propno)
WHERE snapshot_name = 'referee'
UNION
SELECT
    propno,
    ref_type,
    row_number() OVER (PARTITION BY stage ORDER BY fresh),
    * EXCLUDE (stage, propno, ref_type)
FROM (${fresh_referees}) fresh
