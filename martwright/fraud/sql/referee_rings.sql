WITH RECURSIVE mobiles AS (${proposal_mobiles}),
labels (propno, ring_id) USING KEY (propno) AS (
    SELECT DISTINCT sz_application_no, sz_application_no
    FROM bureau_references
    WHERE sz_application_no IS NOT NULL
    UNION ALL
    SELECT propno, min(offered)
    FROM (SELECT mobile, min(ring_id) AS offered FROM labels JOIN mobiles USING (propno) GROUP BY 1)
    JOIN mobiles USING (mobile)
    JOIN recurring.labels known USING (propno)
    WHERE offered < known.ring_id
    GROUP BY propno
)
SELECT propno, ring_id, count(*) OVER (PARTITION BY ring_id) AS ring_size FROM labels
