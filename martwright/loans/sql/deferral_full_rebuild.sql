SELECT DISTINCT
    szloanapplnno AS propno,
    isrno AS sl_no,
    (
        SELECT max(description)
        FROM masters
        WHERE master = 'condition' AND code = szdoccode
            AND system_name = '001' AND type_code = 'HOLDPAYMENTDOCUMENT'
    ) AS document_name,
    (
        SELECT max(description)
        FROM masters
        WHERE master = 'reason' AND code = szreasoncode AND type_code = 'HP'
    ) AS hold_reason,
    iholdpercent AS hold_percent,
    fholdamount AS hold_amount,
    creleasedyn AS hold_release_status,
    dtreleased AS hold_released_date,
    TIMESTAMP '2024-06-15 10:00:00' AS update_on
FROM hold_payments
WHERE szloanapplnno IS NOT NULL
