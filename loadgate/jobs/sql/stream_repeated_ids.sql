SELECT upload_id, tree_code, count(*) AS copies, min(row_no) AS first_row_no,
    max(row_no) AS last_row_no
FROM clean_trees
WHERE tree_code IS NOT NULL
GROUP BY ALL
HAVING copies > 1
