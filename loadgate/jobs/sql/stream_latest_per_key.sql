SELECT genus, tree_code, height, leaf_type, upload_id, row_no, submitted_at,
    count(*) OVER (PARTITION BY genus, tree_code) AS rows_seen
FROM clean_trees JOIN uploads USING (upload_id)
WHERE genus IS NOT NULL AND tree_code IS NOT NULL
QUALIFY rows_seen = row_number() OVER (
    PARTITION BY genus, tree_code ORDER BY submitted_at, upload_id, row_no
)
