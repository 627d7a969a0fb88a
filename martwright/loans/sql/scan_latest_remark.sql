WITH negative AS (
    SELECT DISTINCT propno, notification_id
    FROM (${scan_rows})
    WHERE 'NEGATIVE' IN (verfiy_results, pst_verfiy_results)
        AND propno IS NOT NULL AND notification_id IS NOT NULL
)
SELECT
    propno,
    notification_id,
    count(sz_application_no) OVER (PARTITION BY propno, notification_id) AS remarks,
    i_srno AS srno,
    sz_rcudec AS decision,
    sz_doc_remarks AS doc_remarks
FROM negative
LEFT JOIN (SELECT DISTINCT * FROM document_remarks)
    ON sz_application_no = propno AND i_notification_id = notification_id
QUALIFY 1 = row_number() OVER (
    PARTITION BY propno, notification_id
    ORDER BY i_srno DESC NULLS LAST, sz_rcudec DESC NULLS LAST, sz_doc_remarks DESC NULLS LAST
)
