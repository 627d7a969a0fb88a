WITH started AS (
    SELECT propno, min(enquiry_completed_date)::DATE AS start
    FROM proposal_feeds
    WHERE feed = 'enquiry' AND propno IS NOT NULL AND enquiry_completed_date IS NOT NULL
    GROUP BY propno
),
documents AS (
    SELECT sz_application_no AS propno, min(dt_doc_date)::DATE AS first_document
    FROM document_scans
    GROUP BY 1
)
SELECT
    date_trunc('month', start)::DATE AS month_start,
    count(*) AS proposals,
    count(*) FILTER (propno IN (SELECT propno FROM proposal_feeds WHERE feed = 'bureau_enquiry'))
        AS bureau_checked,
    count(*) FILTER (propno IN (SELECT propno FROM proposal_feeds WHERE feed = 'details'))
        AS sourced,
    count(first_document) AS documented,
    avg(first_document - start) AS mean_days_to_document
FROM started
LEFT JOIN documents USING (propno)
GROUP BY 1
