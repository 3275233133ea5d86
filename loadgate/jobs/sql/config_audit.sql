SELECT * FROM (
    SELECT 'destinations' AS config_table, destination_id AS config_id, unnest([
        CASE WHEN import_type NOT IN ('insert', 'update', 'upsert') THEN 'bad_import_type' END,
        CASE WHEN geometry_source NOT IN ('none', 'lonlat', 'wkt') THEN 'bad_geometry_source' END,
        CASE WHEN destination_id > min(destination_id) OVER scope THEN 'repeated_scope' END,
        CASE WHEN '' IN (table_schema, table_name, repository, project, import_type,
                geometry_source, unique_id_field)
            OR 0 IN (list_count(target_fields), list_count(duplicate_check_fields))
            THEN 'blank_required' END
    ]) AS problem
    FROM destinations WINDOW scope AS (PARTITION BY table_schema, table_name, repository, project)
    UNION ALL
    SELECT 'field_rules', rule_id, unnest([
        CASE WHEN criteria_type NOT IN ('not_null', 'format', 'valid') THEN 'bad_criteria_type' END,
        CASE WHEN rule_id > min(rule_id) OVER code THEN 'repeated_code' END,
        CASE WHEN '' IN (table_schema, table_name, rule_code, rule_label, rule_condition)
            THEN 'blank_required' END
    ])
    FROM field_rules WINDOW code AS (PARTITION BY table_schema, table_name, rule_code)
)
WHERE problem IS NOT NULL
