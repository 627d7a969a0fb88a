WITH scans AS (
    SELECT
        sz_application_no AS propno,
        count(*) AS n,
        min(dt_doc_date) AS first_document,
        max(dt_doc_date) AS last_document
    FROM (SELECT DISTINCT * FROM document_scans)
    GROUP BY 1
),
remarks AS (
    SELECT sz_application_no AS propno, count(*) AS n
    FROM (SELECT DISTINCT * FROM document_remarks)
    GROUP BY 1
),
holds AS (
    SELECT
        szloanapplnno AS propno,
        count(*) AS n,
        sum(fholdamount) FILTER (creleasedyn IS DISTINCT FROM 'Y') AS held
    FROM (SELECT DISTINCT * FROM hold_payments)
    GROUP BY 1
),
decisions AS (
    SELECT
        sz_application_no AS propno,
        count(*) AS n,
        count(*) FILTER (c_user_specified_yn = 'N') AS rejected
    FROM (SELECT DISTINCT * FROM deviations)
    GROUP BY 1
),
referees AS (
    SELECT sz_application_no AS propno, count(*) AS n
    FROM (SELECT DISTINCT * FROM bureau_references)
    GROUP BY 1
)
SELECT
    propno,
    coalesce(scans.n, 0) AS scans,
    coalesce(remarks.n, 0) AS remarks,
    coalesce(holds.n, 0) AS holds,
    coalesce(decisions.n, 0) AS deviations,
    coalesce(referees.n, 0) AS referees,
    first_document,
    last_document,
    coalesce(held, 0)::DECIMAL(28, 2) AS open_hold_amount,
    coalesce(rejected, 0) AS rejected_deviations,
    propno IN (${listed_proposals}) AS listed
FROM (SELECT DISTINCT propno FROM (${transaction_proposals}) WHERE propno IS NOT NULL)
LEFT JOIN scans USING (propno)
LEFT JOIN remarks USING (propno)
LEFT JOIN holds USING (propno)
LEFT JOIN decisions USING (propno)
LEFT JOIN referees USING (propno)
