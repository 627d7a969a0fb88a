SELECT 'remark' AS snapshot_name, sz_application_no AS propno FROM document_remarks
UNION ALL SELECT 'scan', sz_application_no FROM document_scans
UNION ALL SELECT 'deferral', szloanapplnno FROM hold_payments
UNION ALL SELECT 'deviation', sz_application_no FROM deviations
UNION ALL SELECT 'referee', sz_application_no FROM bureau_references
