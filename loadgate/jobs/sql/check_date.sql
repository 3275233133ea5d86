SELECT upload_id, row_no, cell, cell IS NULL OR parsed IS NOT NULL AS fits, parsed
FROM (
    SELECT *, inspected_on AS cell, CASE
        WHEN regexp_full_match(cell, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND cell >= '0001'
        THEN try_cast(cell AS DATE)
    END AS parsed
    FROM clean_inspections
)
