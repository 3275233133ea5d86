SELECT upload_id, row_no, tree_id, moved OR grew OR turned AS changed,
    nullif(concat_ws(', ', if(moved, 'geom', NULL), if(grew, 'height', NULL),
        if(turned, 'leaf_type', NULL)), '') AS changed_fields,
    changed_between_values
FROM (
    SELECT s.upload_id, s.row_no, t.tree_id,
        s.x IS DISTINCT FROM t.geom.x OR s.y IS DISTINCT FROM t.geom.y AS moved,
        s.height IS DISTINCT FROM t.height AS grew,
        s.leaf_type IS DISTINCT FROM t.leaf_type AS turned,
        (s.x <> t.geom.x OR s.y <> t.geom.y OR s.height <> t.height OR s.leaf_type <> t.leaf_type)
            IS TRUE AS changed_between_values
    FROM placed_trees s JOIN trees t USING (genus, tree_code)
)
