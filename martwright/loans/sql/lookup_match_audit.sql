WITH lookups (lookup_name, list) AS (
    VALUES
        ('hold_reason', 'reason'),
        ('deviation_reason', 'reason'),
        ('deviation_code', 'deviation'),
        ('approver_name', 'user'),
        ('approver_designation', 'employee'),
        ('reference_address', 'address')
),
asked (lookup_name, code) AS (
    SELECT 'hold_reason', szreasoncode FROM hold_payments
    UNION ALL SELECT 'deviation_reason', sz_reason_code FROM deviations
    UNION ALL SELECT 'deviation_code', sz_user_deviation_code FROM deviations
    UNION ALL SELECT 'approver_name', sz_approval_userid FROM deviations
    UNION ALL SELECT 'approver_designation', approver FROM (${decoded_deviations})
    UNION ALL SELECT 'reference_address', i_address_sr_no::VARCHAR FROM bureau_references
),
offered (list, code) AS (
    SELECT master, code FROM masters WHERE master IN ('reason', 'deviation', 'user')
    UNION ALL SELECT 'employee', code FROM (${employee_codes})
    UNION ALL SELECT 'address', i_address_sr_no::VARCHAR FROM address_details
),
answered AS (
    SELECT
        a.*,
        (SELECT count(*) FROM offered o WHERE o.list = l.list AND o.code = a.code) AS matches
    FROM asked a
    JOIN lookups l USING (lookup_name)
)
SELECT
    lookup_name,
    count(matches) AS source_rows,
    count(matches) - count(code) AS null_key_rows,
    count(code) FILTER (matches = 0) AS unmatched_rows,
    count(code) FILTER (matches > 1) AS multiplied_rows,
    coalesce(sum(if(matches = 0, 1, matches)), 0)::BIGINT AS joined_rows
FROM lookups
LEFT JOIN answered USING (lookup_name)
GROUP BY lookup_name
