WITH published AS (SELECT propno, count(*) AS n FROM (${fresh_referees}) GROUP BY propno)
SELECT propno, stage, count(*) AS referees, coalesce(n, 0) AS published_rows
FROM bureau_references
JOIN (SELECT DISTINCT * FROM (${referee_key_entries})) ON propno = sz_application_no
LEFT JOIN published USING (propno)
WHERE sz_ref_type IS NOT NULL AND i_srl_no IS NOT NULL
GROUP BY propno, stage, n
