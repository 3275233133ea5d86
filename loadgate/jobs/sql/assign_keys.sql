SELECT upload_id, row_no,
    (SELECT coalesce(max(tree_id), 0) FROM trees) + row_number() OVER (ORDER BY place) AS tree_id
FROM new_trees
