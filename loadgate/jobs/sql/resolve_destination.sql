SELECT upload_id, destination_id, import_type, geometry_source, unique_id_field,
    array_to_string(list_sort(kept), ', ') AS kept_columns
FROM uploads LEFT JOIN routes USING (upload_id)
