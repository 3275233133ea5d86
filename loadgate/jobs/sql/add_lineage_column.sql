SELECT table_name, stored_id, false AS column_added, batch_name FROM stored_lineage
UNION ALL SELECT 'footways', footway_id, true, NULL FROM footways
UNION ALL SELECT 'gardens', garden_id, true, NULL FROM gardens
