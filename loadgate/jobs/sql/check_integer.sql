SELECT upload_id, row_no, cell, cell IS NULL OR parsed IS NOT NULL AS fits, parsed
FROM (
    SELECT *, girth_cm AS cell,
        CASE WHEN regexp_full_match(cell, '[+-]?[0-9]+') THEN try_cast(cell AS INT) END AS parsed
    FROM clean_inspections
)
