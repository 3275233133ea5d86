SELECT s.upload_id, s.row_no, json_extract_string(to_json(s), '/' || unique_id_field) AS row_id,
    count(*) AS stored_rows, min(t.tree_id) AS tree_id
FROM clean_trees s
JOIN routes USING (upload_id)
JOIN trees t ON coalesce(t.genus, '') = coalesce(s.genus, '')
    AND coalesce(t.tree_code, '') = coalesce(s.tree_code, '')
WHERE import_type = 'insert'
GROUP BY ALL
