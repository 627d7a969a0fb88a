SELECT
    i_mobileno AS mobile,
    count(DISTINCT propno) AS proposals,
    count(DISTINCT i_address_sr_no) AS addresses,
    count(DISTINCT concat(sz_first_name, ' ', sz_middle_name, ' ', sz_last_name)) AS spellings,
    min(propno) AS first_propno
FROM (${referee_addresses})
WHERE i_mobileno <> 0
GROUP BY i_mobileno
HAVING proposals > 1
