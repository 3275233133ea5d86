-- The rows whose key neither a stored tree nor an earlier row has.
SELECT * FROM backlog b
WHERE NOT EXISTS (SELECT 1 FROM trees t WHERE t.genus = b.genus AND t.tree_code = b.tree_code)
QUALIFY genus IS NULL OR tree_code IS NULL
    OR place = min(place) OVER (PARTITION BY genus, tree_code)
