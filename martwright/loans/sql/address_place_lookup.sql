SELECT
    i_address_sr_no AS address_no,
    sz_state AS state,
    city,
    taluk,
    town,
    left(sz_postal_code, 6) AS pincode,
    coalesce(len(towns_in_any_state), 0) AS towns_in_any_state
FROM (${placed_addresses})
