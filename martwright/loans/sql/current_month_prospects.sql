WITH june AS (
    SELECT * FROM proposal_feeds WHERE strftime(enquiry_completed_date, '%Y-%m') = '2024-06'
),
sourced AS (SELECT * FROM proposal_feeds WHERE source_from = 'DIYA')
SELECT 'standard' AS flow, propno, count(*) AS enquiries
FROM june
WHERE feed = 'enquiry' AND propno NOT IN (SELECT propno FROM sourced WHERE feed = 'details')
GROUP BY propno
UNION ALL
SELECT 'bureau', propno, count(*)
FROM june
WHERE feed = 'bureau_enquiry'
    AND propno NOT IN (SELECT propno FROM sourced WHERE feed = 'bureau_details')
GROUP BY propno
