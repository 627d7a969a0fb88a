WITH sources (source_table) AS (
    VALUES
        ('document_remarks'),
        ('document_scans'),
        ('hold_payments'),
        ('deviations'),
        ('bureau_references')
),
tested (source_table, propno, rest_of_key, coded, vocabulary) AS (
    SELECT
        'document_remarks', sz_application_no, i_notification_id || '/' || i_srno,
        sz_rcudec, ['OK', 'NG', 'RF', 'FR']
    FROM document_remarks
    UNION ALL
    SELECT
        'document_scans', sz_application_no, i_notification_id::VARCHAR,
        sz_doc_status, ['RECEIVED', 'PENDING', 'DEFERRED', 'WAIVED', 'REJECTED']
    FROM document_scans
    UNION ALL
    SELECT 'hold_payments', szloanapplnno, isrno::VARCHAR, creleasedyn, ['Y', 'N']
    FROM hold_payments
    UNION ALL
    SELECT
        'deviations', sz_application_no, i_deviation_srno::VARCHAR, c_user_specified_yn, ['Y', 'N']
    FROM deviations
    UNION ALL
    SELECT
        'bureau_references', sz_application_no, i_srl_no || '/' || sz_ref_type,
        sz_ref_type, ['PERSONAL', 'FAMILY', 'TRADE', 'OFFICE']
    FROM bureau_references
),
failure (source_table, test) AS (
    SELECT source_table, 'unique'
    FROM tested
    WHERE propno IS NOT NULL AND rest_of_key IS NOT NULL
    GROUP BY source_table, propno, rest_of_key
    HAVING count(*) > 1
    UNION ALL
    SELECT source_table, 'not_null' FROM tested WHERE propno IS NULL
    UNION ALL
    SELECT source_table, 'accepted_values'
    FROM tested
    WHERE NOT list_contains(vocabulary, coded)
    GROUP BY source_table, coded
    UNION ALL
    SELECT source_table, 'relationships'
    FROM tested
    ANTI JOIN (FROM proposal_feeds WHERE feed IN ('enquiry', 'bureau_enquiry')) USING (propno)
    WHERE propno IS NOT NULL
)
SELECT d.*, count(f.test) AS failures, count(f.test) = 0 AS passed
FROM (
    SELECT *, unnest(['unique', 'not_null', 'accepted_values', 'relationships']) AS test
    FROM sources
) d
LEFT JOIN failure f USING (source_table, test)
GROUP BY ALL
