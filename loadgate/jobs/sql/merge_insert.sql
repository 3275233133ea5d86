SELECT tree_id AS stored_id, tree_code, genus, leaf_type, height, geom.x, geom.y, planted_year,
    NULL AS upload_id, NULL AS import_action
FROM trees
UNION ALL
SELECT NULL, tree_code, genus, leaf_type, height, x, y, NULL, upload_id, 'I' FROM new_trees
