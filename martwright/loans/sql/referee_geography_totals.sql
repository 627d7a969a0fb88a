SELECT
    sz_state AS state,
    sz_city AS city_code,
    coalesce(description, '') AS city,
    count(DISTINCT propno) AS proposals,
    count(DISTINCT i_address_sr_no) AS addresses
FROM (${referee_addresses})
LEFT JOIN (${latest_place_names}) ON master = 'city' AND state_code = sz_state AND code = sz_city
GROUP BY 1, 2, 3
