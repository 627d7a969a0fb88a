WITH due AS (
    SELECT *, sz_application_no IN (${standard_prospects}) AS is_prospect
    FROM (${decoded_deviations})
    WHERE sz_application_no IN (${refreshed_proposals})
)
SELECT propno, deviation.*
FROM prior_snapshots
ANTI JOIN (${refreshed_proposals}) USING (propno)
WHERE snapshot_name = 'deviation'
UNION
SELECT
    sz_application_no,
    i_deviation_srno,
    severity,
    if(is_prospect, c_user_specified_yn, c_status),
    sz_user_deviation_code,
    kinds.description,
    sz_reason_code,
    if(reasons.type_code = 'DEV_REJ_REASON', reasons.description, NULL),
    c_mitigant_met_status,
    severity,
    users.description,
    decision,
    if(reasons.type_code = 'DEV_APP_REASON', reasons.description, NULL),
    sz_remarks_auth,
    'ADMIN',
    TIMESTAMP '2024-06-15 10:00:00',
    if(is_prospect, NULL, approver),
    if(is_prospect, NULL, coalesce(employees.description, ''))
FROM due
LEFT JOIN masters kinds ON kinds.master = 'deviation' AND kinds.code = sz_user_deviation_code
LEFT JOIN masters users ON users.master = 'user' AND users.code = sz_approval_userid
LEFT JOIN masters reasons ON reasons.master = 'reason' AND reasons.code = sz_reason_code
LEFT JOIN (${employee_codes}) employees ON employees.code = approver
