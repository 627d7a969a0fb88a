WITH distinct_referees AS (
    SELECT DISTINCT ON (
        sz_application_no, sz_ref_type, i_srl_no, sz_relationship, i_address_sr_no,
        concat(sz_first_name, ' ', sz_middle_name, ' ', sz_last_name)
    ) *
    FROM bureau_references
    WHERE sz_application_no IS NOT NULL
),
fullest_addresses AS (
    SELECT DISTINCT ON (i_address_sr_no) *
    FROM (
        SELECT list_count(list_value(UNPACK(COLUMNS(*)::VARCHAR))) AS filled, * FROM address_details
    )
    ORDER BY ALL DESC NULLS LAST
)
SELECT propno, ref_type, row_number() OVER (ORDER BY details) AS slno, * EXCLUDE (propno, ref_type)
FROM (
    WITH bureau_references AS (FROM distinct_referees), address_details AS (FROM fullest_addresses)
    SELECT * EXCLUDE (srl_no, towns, has_address) FROM (${referee_details})
) details
