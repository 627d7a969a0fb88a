SELECT propno, notification_id, MAP {'NEGATIVE': 1, 'POSITIVE': 0}[verfiy_results] AS label
FROM (SELECT DISTINCT * FROM (${scan_rows}))
WHERE doc_date >= '2024-05-01'
