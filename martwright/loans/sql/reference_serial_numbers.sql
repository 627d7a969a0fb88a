SELECT row_number() OVER (ORDER BY propno, ref_type, srl_no, ref_name) AS slno, *
FROM (
    SELECT
        sz_application_no AS propno,
        sz_ref_type AS ref_type,
        i_srl_no AS srl_no,
        concat(sz_first_name, ' ', sz_middle_name, ' ', sz_last_name) AS ref_name
    FROM bureau_references
)
