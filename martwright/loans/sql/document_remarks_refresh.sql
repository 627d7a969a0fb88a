SELECT propno, remark.*
FROM prior_snapshots
ANTI JOIN (${listed_proposals}) USING (propno)
WHERE snapshot_name = 'remark'
UNION
SELECT
    left(sz_application_no, 80),
    i_notification_id::DECIMAL(38, 6),
    left(sz_reasoncode, 80),
    left(sz_doc_remarks, 8000),
    left(sz_rcudec, 2),
    left(sz_userid, 60),
    left(sz_activity_code, 80),
    left(sz_reason_type, 80),
    i_srno::DECIMAL(38, 6)
FROM document_remarks
WHERE sz_application_no IN (${listed_proposals})
