WITH reasons AS (FROM masters WHERE master = 'reason')
SELECT DISTINCT
    sz_application_no AS propno,
    i_deviation_srno AS activity_id,
    severity AS slno,
    c_status AS deviation_flag,
    sz_user_deviation_code AS deviation_code,
    (
        SELECT max(description)
        FROM masters
        WHERE master = 'deviation' AND code = sz_user_deviation_code
    ) AS deviation,
    sz_reason_code AS reason_code,
    (
        SELECT max(description)
        FROM reasons
        WHERE type_code = 'DEV_REJ_REASON' AND code = sz_reason_code
    ) AS reason,
    c_mitigant_met_status AS mitigant_status,
    severity AS deviation_level,
    (SELECT max(description) FROM masters WHERE master = 'user' AND code = sz_approval_userid)
        AS apporved_by,
    decision AS deviation_status,
    (
        SELECT max(description)
        FROM reasons
        WHERE type_code = 'DEV_APP_REASON' AND code = sz_reason_code
    ) AS appr_reason,
    sz_remarks_auth AS app_remarks,
    'ADMIN' AS update_by,
    TIMESTAMP '2024-06-15 10:00:00' AS updated_on,
    approver AS approval_userid,
    (SELECT coalesce(max(description), '') FROM (${employee_codes}) WHERE code = approver)
        AS approval_designation
FROM (${decoded_deviations})
WHERE sz_application_no IS NOT NULL
