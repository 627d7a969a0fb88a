SELECT application_no AS propno, * EXCLUDE (application_no)
FROM (SELECT COLUMNS('^[a-z]+_(.*)') AS "\1" FROM document_scans)
