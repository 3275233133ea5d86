WITH latest AS (
    SELECT * FROM backlog
    QUALIFY genus IS NULL OR tree_code IS NULL
        OR place = max(place) OVER (PARTITION BY genus, tree_code)
), written AS (
    SELECT t.tree_id, t.planted_year, s.*
    FROM latest s LEFT JOIN trees t ON t.genus = s.genus AND t.tree_code = s.tree_code
    WHERE t.tree_id IS NULL
        OR (s.height, s.leaf_type, s.x, s.y)
            IS DISTINCT FROM (t.height, t.leaf_type, t.geom.x, t.geom.y)
)
SELECT tree_id AS stored_id, tree_code, genus, leaf_type, height, x, y, planted_year, upload_id,
    if(tree_id IS NULL, 'I', 'U') AS import_action
FROM written
UNION ALL
SELECT tree_id, tree_code, genus, leaf_type, height, geom.x, geom.y, planted_year, NULL, NULL
FROM trees ANTI JOIN written USING (tree_id)
