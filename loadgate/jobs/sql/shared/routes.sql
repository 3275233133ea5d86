-- The uploads that have a destination, with it.
SELECT u.upload_id, d.*,
    list_distinct(d.target_fields || [d.unique_id_field] || CASE d.geometry_source
        WHEN 'lonlat' THEN ['longitude', 'latitude'] WHEN 'wkt' THEN ['wkt'] ELSE [] END) AS kept
FROM uploads u
JOIN destinations d
    ON d.table_schema = coalesce(nullif(u.table_schema, ''), 'public')
    AND d.table_name = u.table_name AND d.repository = u.repository AND d.project = u.project
WHERE d.import_type IN ('insert', 'update', 'upsert')
    AND d.geometry_source IN ('none', 'lonlat', 'wkt')
QUALIFY row_number() OVER (PARTITION BY u.upload_id ORDER BY d.destination_id) = 1
