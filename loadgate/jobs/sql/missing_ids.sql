SELECT upload_id, row_no, tree_code AS row_id
FROM clean_trees JOIN routes USING (upload_id) ANTI JOIN trees USING (tree_code)
WHERE import_type = 'update' AND unique_id_field = 'tree_code' AND tree_code IS NOT NULL
