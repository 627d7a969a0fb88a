WITH places AS (${latest_place_names})
SELECT
    a.*,
    coalesce(city.description, '') AS city,
    coalesce(taluk.description, '') AS taluk,
    coalesce(town.description, '') AS town,
    (
        SELECT list(coalesce(p.description, ''))
        FROM places p
        WHERE p.master = 'town' AND p.taluk_code = sz_talukcode AND p.code = sz_towncode
    ) AS towns_in_any_state
FROM address_details a
LEFT JOIN places city ON city.master = 'city' AND city.state_code = sz_state AND city.code = sz_city
LEFT JOIN places taluk
    ON taluk.master = 'taluk' AND taluk.state_code = sz_state AND taluk.code = sz_talukcode
LEFT JOIN places town
    ON town.master = 'town' AND town.state_code = sz_state
    AND town.taluk_code = sz_talukcode AND town.code = sz_towncode
