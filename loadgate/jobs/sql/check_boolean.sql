SELECT upload_id, row_no, is_hazard AS cell, is_hazard IS NULL OR parsed IS NOT NULL AS fits, parsed
FROM (
    SELECT *, lower(is_hazard) AS word, CASE
        WHEN word IN ('1', 'on') OR prefix('true', word) OR prefix('yes', word) THEN true
        WHEN word IN ('0', 'of', 'off') OR prefix('false', word) OR prefix('no', word) THEN false
    END AS parsed
    FROM clean_inspections
)
