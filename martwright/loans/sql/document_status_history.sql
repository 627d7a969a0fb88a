WITH states AS (
    SELECT DISTINCT ON (propno, doc_req_srno, valid_from)
        sz_application_no AS propno,
        i_doc_req_srno AS doc_req_srno,
        sz_doc_status AS doc_status,
        dt_doc_date AS valid_from
    FROM document_scans
    WHERE propno IS NOT NULL AND doc_req_srno IS NOT NULL AND valid_from IS NOT NULL
    ORDER BY i_notification_id DESC NULLS LAST, doc_status DESC NULLS LAST
),
starts AS (
    FROM states
    WINDOW history AS (PARTITION BY propno, doc_req_srno ORDER BY valid_from)
    QUALIFY row_number() OVER history = 1 OR doc_status IS DISTINCT FROM lag(doc_status) OVER history
)
SELECT
    *,
    lead(valid_from) OVER (PARTITION BY propno, doc_req_srno ORDER BY valid_from) AS valid_to,
    valid_to IS NULL AS is_current
FROM starts
