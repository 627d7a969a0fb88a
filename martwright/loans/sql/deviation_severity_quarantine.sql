SELECT
    sz_application_no AS propno,
    i_deviation_srno AS activity_id,
    sz_severity AS severity,
    CASE
        WHEN trim(sz_severity, ' ') = '' THEN 'empty'
        WHEN severity_is_digits THEN 'out_of_range'
        ELSE 'not_integer'
    END AS problem,
    coalesce(sz_application_no IN (${refreshed_proposals}), false) AS blocks_refresh
FROM (${decoded_deviations}) d
WHERE sz_severity IS NOT NULL AND d.severity IS NULL
