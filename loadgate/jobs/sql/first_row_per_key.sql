SELECT upload_id, row_no, genus, tree_code, height, count(*) OVER same_key - 1 AS skipped_rows
FROM clean_trees
WINDOW same_key AS (
    PARTITION BY upload_id, genus, tree_code, if(genus IS NULL OR tree_code IS NULL, row_no, NULL)
)
QUALIFY row_no = min(row_no) OVER same_key
