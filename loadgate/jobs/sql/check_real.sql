SELECT upload_id, row_no, crown_m AS cell, crown_m IS NULL OR value IS NOT NULL AS fits,
    value AS parsed
FROM clean_inspections LEFT JOIN reals ON reals.cell = crown_m
