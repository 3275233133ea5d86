-- Uploaded inspections with clean cells.
SELECT upload_id, row_no,
    nullif(nullif(trim(COLUMNS(* EXCLUDE (upload_id, row_no)), ' '), ''), 'NULL')
FROM staged_inspections
