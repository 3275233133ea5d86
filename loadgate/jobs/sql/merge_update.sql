WITH written AS (
    SELECT t.tree_id, t.genus, t.planted_year, s.* EXCLUDE (genus)
    FROM (SELECT * FROM backlog QUALIFY place = max(place) OVER (PARTITION BY tree_code)) s
    JOIN trees t ON t.tree_code = s.tree_code
    WHERE (s.height, s.leaf_type, s.x, s.y)
        IS DISTINCT FROM (t.height, t.leaf_type, t.geom.x, t.geom.y)
)
SELECT tree_id, tree_code, genus, leaf_type, height, x, y, planted_year, upload_id,
    'U' AS import_action
FROM written
UNION ALL
SELECT tree_id, tree_code, genus, leaf_type, height, geom.x, geom.y, planted_year, NULL, NULL
FROM trees ANTI JOIN written USING (tree_id)
