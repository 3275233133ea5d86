-- Every uploaded coordinate or crown width that is a real, with its value.
SELECT cell, try_cast(cell AS FLOAT) AS value
FROM (
    SELECT longitude AS cell FROM clean_trees
    UNION SELECT latitude FROM clean_trees
    UNION SELECT crown_m FROM clean_inspections
)
WHERE regexp_full_match(cell, '(?i)nan|[+-]?inf(inity)?')
    OR regexp_full_match(cell, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
    AND isfinite(value) AND (value <> 0 OR NOT regexp_matches(cell, '^[^eE]*[1-9]'))
