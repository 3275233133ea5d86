-- Uploaded trees with their point, which is null unless both coordinates are reals.
SELECT t.*,
    CASE WHEN north.value IS NOT NULL THEN east.value::DOUBLE END AS x,
    CASE WHEN east.value IS NOT NULL THEN north.value::DOUBLE END AS y
FROM clean_trees t
LEFT JOIN reals east ON east.cell = t.longitude
LEFT JOIN reals north ON north.cell = t.latitude
