SELECT
    sz_application_no AS propno,
    i_deviation_srno AS activity_id,
    if(label IS NULL, 'open', if(right(propno, 1) IN ('0', '5'), 'test', 'train')) AS subset,
    label
FROM (SELECT DISTINCT *, MAP {'Y': 1, 'N': 0}[c_user_specified_yn] AS label FROM deviations)
