WITH widths (column_name, width) AS (
    VALUES
        ('sz_application_no', 80),
        ('sz_reasoncode', 80),
        ('sz_doc_remarks', 8000),
        ('sz_rcudec', 2),
        ('sz_userid', 60),
        ('sz_activity_code', 80),
        ('sz_reason_type', 80)
),
texts AS (UNPIVOT document_remarks ON COLUMNS('^sz_') INTO NAME column_name VALUE content)
SELECT
    column_name,
    width,
    count(content) AS filled_rows,
    count(*) FILTER (length(content) > width) AS cut_rows,
    coalesce(sum(length(content) - length(left(content, width))), 0)::BIGINT AS lost_characters,
    max(length(content))::INT AS max_length
FROM widths
LEFT JOIN texts USING (column_name)
GROUP BY ALL
