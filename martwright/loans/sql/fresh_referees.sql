SELECT stage, d.* EXCLUDE (srl_no, towns, has_address) REPLACE (unnest(towns) AS town)
FROM (${referee_details}) d
JOIN (${referee_key_entries}) USING (propno)
JOIN bureau_references
    ON sz_application_no = d.propno AND sz_ref_type = ref_type AND i_srl_no = srl_no
WHERE has_address
