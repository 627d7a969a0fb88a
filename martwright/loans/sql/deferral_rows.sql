WITH document_names AS (
    SELECT list(if(system_name = '001' AND type_code = 'HOLDPAYMENTDOCUMENT', description, NULL))
    FROM masters
    WHERE master = 'condition'
)
SELECT
    szloanapplnno AS propno,
    isrno AS sl_no,
    unnest(coalesce(if(szdoccode = szloanapplnno, (FROM document_names), NULL), [NULL]))
        AS document_name,
    if(type_code = 'HP', description, NULL) AS hold_reason,
    iholdpercent AS hold_percent,
    fholdamount AS hold_amount,
    creleasedyn AS hold_release_status,
    dtreleased AS hold_released_date
FROM hold_payments
LEFT JOIN masters ON master = 'reason' AND code = szreasoncode
