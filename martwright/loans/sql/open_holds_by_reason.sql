SELECT
    szreasoncode AS reason_code,
    (
        SELECT max(description)
        FROM masters
        WHERE master = 'reason' AND type_code = 'HP' AND code = szreasoncode
    ) AS hold_reason,
    count(*) AS holds,
    count(*) FILTER (is_open) AS open_holds,
    count(DISTINCT szloanapplnno) FILTER (is_open) AS open_proposals,
    coalesce(sum(fholdamount) FILTER (is_open), 0)::DECIMAL(28, 2) AS open_amount,
    coalesce(sum(fholdamount) FILTER (NOT is_open), 0)::DECIMAL(28, 2) AS released_amount
FROM (SELECT DISTINCT *, creleasedyn IS DISTINCT FROM 'Y' AS is_open FROM hold_payments)
GROUP BY szreasoncode
