SELECT upload_id, row_no, tree_code, count(*) OVER (PARTITION BY tree_code) AS rows_with_code
FROM clean_inspections ANTI JOIN trees USING (tree_code)
WHERE tree_code IS NOT NULL
