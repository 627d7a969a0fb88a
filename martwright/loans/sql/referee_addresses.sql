SELECT sz_application_no AS propno, *
FROM bureau_references
JOIN address_details USING (i_address_sr_no)
WHERE sz_application_no IS NOT NULL
