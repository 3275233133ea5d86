SELECT upload_id, first_value(upload_id) OVER copies AS first_upload_id,
    row_number() OVER copies AS copy_no, len(content) AS line_count
FROM uploads
JOIN (SELECT upload_id, list(line_text ORDER BY line_no) AS content FROM upload_lines GROUP BY ALL)
    USING (upload_id)
WINDOW copies AS (
    PARTITION BY coalesce(nullif(table_schema, ''), 'public'), table_name, repository, project,
        content
    ORDER BY submitted_at, upload_id
)
QUALIFY copy_no > 1
