SELECT d.upload_id, r.rule_id, r.criteria_type, r.rule_code,
    row_number() OVER (
        PARTITION BY d.upload_id
        ORDER BY list_position(['not_null', 'format', 'valid'], r.criteria_type), r.rule_id
    )::INT AS run_order
FROM routes d JOIN field_rules r USING (table_schema, table_name)
WHERE coalesce(r.repository, d.repository) = d.repository
    AND coalesce(r.project, d.project) = d.project
    AND r.criteria_type IN ('not_null', 'format', 'valid')
