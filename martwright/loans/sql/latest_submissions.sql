SELECT propno, doc_req_srno, doc_date, notification_id, doc_status
FROM (${scan_rows})
WHERE propno IS NOT NULL AND doc_req_srno IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY propno, doc_req_srno
    ORDER BY doc_date DESC NULLS LAST, notification_id DESC NULLS LAST, doc_status DESC NULLS LAST
)
