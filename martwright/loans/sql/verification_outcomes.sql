SELECT
    doc_code,
    current_stage_code AS stage_code,
    count(*) AS submissions,
    count(*) FILTER (verfiy_results IN ('POSITIVE', 'NEGATIVE', 'REFER')) AS checked,
    count(*) FILTER (verfiy_results = 'NEGATIVE') AS negative,
    count(*) FILTER (
        verfiy_results = 'POSITIVE' AND pst_verfiy_results IN ('POSITIVE', 'NEGATIVE', 'REFER')
    ) AS rechecked,
    count(*) FILTER (verfiy_results = 'POSITIVE' AND pst_verfiy_results = 'NEGATIVE') AS overturned,
    overturned / nullif(rechecked, 0) AS overturn_rate
FROM (SELECT DISTINCT * FROM (${scan_rows}))
GROUP BY 1, 2
