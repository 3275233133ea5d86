SELECT upload_id, row_no, cell, cell IS NULL OR parsed IS NOT NULL AS fits, parsed,
    coalesce(lower(cell) = parsed, false) AS strict_form
FROM (
    SELECT *, inspection_uuid AS cell, regexp_replace(cell, '^\{(.*)\}$', '\1') AS bare, CASE
        WHEN regexp_full_match(bare, '[[:xdigit:]]{4}(-?[[:xdigit:]]{4}){7}')
        THEN bare::UUID::VARCHAR
    END AS parsed
    FROM clean_inspections
)
