SELECT upload_id, row_no,
    CASE WHEN longitude IS NULL OR latitude IS NULL THEN 'missing'
        WHEN x IS NULL THEN 'unfit' ELSE 'point' END AS status,
    x, y, CASE WHEN x IS NOT NULL THEN 4326 END AS srid
FROM placed_trees
