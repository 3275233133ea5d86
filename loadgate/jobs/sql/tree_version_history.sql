WITH openings AS (
    SELECT *, row_number() OVER in_order AS n,
        count(*) OVER (PARTITION BY genus, tree_code) AS total
    FROM clean_trees JOIN uploads USING (upload_id)
    WHERE genus IS NOT NULL AND tree_code IS NOT NULL
    WINDOW in_order AS (PARTITION BY genus, tree_code ORDER BY submitted_at, upload_id, row_no)
    QUALIFY n = 1 OR height IS DISTINCT FROM lag(height) OVER in_order
        OR leaf_type IS DISTINCT FROM lag(leaf_type) OVER in_order
)
SELECT genus, tree_code, row_number() OVER by_version AS version_no, height, leaf_type, upload_id,
    submitted_at AS valid_from, lead(submitted_at) OVER by_version AS valid_to,
    coalesce(lead(n) OVER by_version, total + 1) - n AS rows_seen
FROM openings
WINDOW by_version AS (PARTITION BY genus, tree_code ORDER BY n)
