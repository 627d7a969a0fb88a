SELECT
    propno,
    count(*) AS requirements,
    count(*) FILTER (doc_status = 'RECEIVED') AS received,
    count(*) FILTER (doc_status = 'PENDING') AS pending,
    count(*) FILTER (doc_status = 'DEFERRED') AS deferred,
    count(*) FILTER (doc_status = 'WAIVED') AS waived,
    count(*) FILTER (doc_status = 'REJECTED') AS rejected,
    count(*) FILTER (
        coalesce(doc_status, '') NOT IN ('RECEIVED', 'PENDING', 'DEFERRED', 'WAIVED', 'REJECTED')
    ) AS other_status,
    bool_and(coalesce(doc_status, '') IN ('RECEIVED', 'WAIVED')) AS is_complete
FROM (${latest_submissions})
GROUP BY propno
