-- The members of the lineage of every stored tree and inspection.
SELECT table_name, stored_id, members ->> 'import_login' AS import_login,
    members ->> 'import_temp_table' AS batch_name, members ->> 'import_time' AS import_time,
    members ->> 'action' AS action
FROM (
    SELECT 'trees' AS table_name, tree_id AS stored_id, try_cast(import_metadata AS JSON) AS members
    FROM trees
    UNION ALL SELECT 'inspections', inspection_id, try_cast(import_metadata AS JSON)
    FROM inspections
)
