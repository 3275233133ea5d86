SELECT upload_id, row_no, count(*) AS near_trees, first(tree_id ORDER BY gap, tree_id) AS tree_id,
    min(gap) AS distance
FROM (
    SELECT p.upload_id, p.row_no, t.tree_id,
        sqrt((p.x - t.geom.x) ** 2 + (p.y - t.geom.y) ** 2) AS gap
    FROM (SELECT * FROM placed_trees ANTI JOIN trees USING (tree_code)) p
    JOIN trees t ON t.geom.x BETWEEN p.x - 0.0001 AND p.x + 0.0001
)
WHERE gap <= 0.00002
GROUP BY ALL
