WITH RECURSIVE mobiles AS (${proposal_mobiles}),
proposals AS (
    SELECT DISTINCT sz_application_no AS propno
    FROM bureau_references
    WHERE sz_application_no IS NOT NULL
),
reached (propno, hops, nearest_flagged) USING KEY (propno) AS (
    SELECT propno, 0, propno
    FROM proposals
    WHERE propno IN (SELECT sz_application_no FROM document_remarks WHERE sz_rcudec = 'FR')
    UNION ALL
    SELECT propno, min(hops) + 1, min(flagged)
    FROM (
        SELECT mobile, min(hops) AS hops, min(nearest_flagged) AS flagged
        FROM reached
        JOIN mobiles USING (propno)
        GROUP BY mobile
    )
    JOIN mobiles USING (mobile)
    WHERE propno NOT IN (SELECT propno FROM recurring.reached)
    GROUP BY propno
)
SELECT * FROM proposals LEFT JOIN reached USING (propno)
