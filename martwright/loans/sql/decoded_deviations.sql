SELECT
    *,
    regexp_full_match(sz_severity, ' *[+-]?[0-9]+ *') AS severity_is_digits,
    if(severity_is_digits, try_cast(sz_severity AS INT), NULL) AS severity,
    coalesce(sz_approval_userid, sz_userid) AS approver,
    MAP {'Y': 'Authorized', 'N': 'Unauthorized/Rejected'}[c_user_specified_yn] AS decision
FROM deviations
