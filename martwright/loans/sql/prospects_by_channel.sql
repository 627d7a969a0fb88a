WITH details AS (SELECT source_from AS channel, propno FROM proposal_feeds WHERE feed = 'details'),
channels AS (SELECT channel FROM details WHERE channel IS NOT NULL UNION SELECT 'KIOSK'),
enquiries AS (
    SELECT
        unnest((SELECT list(channel) FROM channels)) AS channel,
        date_trunc('month', enquiry_completed_date)::DATE AS month_start,
        propno
    FROM proposal_feeds
    WHERE feed = 'enquiry' AND enquiry_completed_date IS NOT NULL
)
SELECT
    channel,
    month_start,
    last_day(month_start) AS month_end,
    count(*) AS enquiries,
    count(*) FILTER (
        NOT EXISTS (
            FROM details d WHERE d.channel = e.channel AND coalesce(d.propno = e.propno, true)
        )
    ) AS prospects,
    EXISTS (FROM details d WHERE d.channel = e.channel AND d.propno IS NULL) AS blocked
FROM enquiries e
GROUP BY channel, month_start
