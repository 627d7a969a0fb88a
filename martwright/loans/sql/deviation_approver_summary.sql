SELECT
    approver AS approval_userid,
    (SELECT coalesce(max(description), '') FROM (${employee_codes}) WHERE code = approver)
        AS designation,
    count(*) AS deviations,
    count(DISTINCT sz_application_no) AS proposals,
    count(*) FILTER (c_user_specified_yn = 'Y') AS authorized,
    count(*) FILTER (c_user_specified_yn = 'N') AS rejected,
    authorized / nullif(authorized + rejected, 0) AS authorized_share,
    max(severity) FILTER (c_user_specified_yn = 'Y') AS top_authorized_level
FROM (SELECT DISTINCT * FROM (${decoded_deviations}))
GROUP BY approver
