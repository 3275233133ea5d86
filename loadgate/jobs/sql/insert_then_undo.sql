SELECT tree_id AS stored_id, tree_code, genus, NULL AS upload_id FROM trees
UNION ALL
SELECT NULL, tree_code, genus, upload_id FROM new_trees WHERE check_or_import = 'import'
