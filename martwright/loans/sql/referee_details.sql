SELECT
    sz_application_no AS propno,
    sz_ref_type AS ref_type,
    i_srl_no AS srl_no,
    concat(sz_first_name, ' ', sz_middle_name, ' ', sz_last_name) AS ref_name,
    sz_relationship AS relation,
    sz_address_1 AS address1,
    sz_address_2 AS address2,
    NULL::VARCHAR AS address3,
    sz_landmark AS landmark,
    sz_state AS state,
    coalesce(city, '') AS city,
    coalesce(taluk, '') AS taluk,
    coalesce(town, '') AS town,
    left(sz_postal_code, 6) AS pincode,
    sz_land_line_no AS contact1,
    NULL::VARCHAR AS contact2,
    i_mobileno::VARCHAR AS mobile1,
    sz_email AS email,
    NULL::VARCHAR AS email2,
    TIMESTAMP '2024-06-15 10:00:00' AS update_on,
    coalesce(towns_in_any_state, ['']) AS towns,
    addresses.i_address_sr_no IS NOT NULL AS has_address
FROM bureau_references
LEFT JOIN (${placed_addresses}) addresses USING (i_address_sr_no)
