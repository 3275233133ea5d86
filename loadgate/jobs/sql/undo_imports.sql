WITH stamps AS (SELECT * FROM stored_lineage WHERE table_name = 'trees'), latest AS (
    SELECT first(batch_name ORDER BY import_time DESC, batch_name DESC) AS batch_name
    FROM stamps
    WHERE import_login IS NOT NULL AND import_time IS NOT NULL AND batch_name IS NOT NULL
    GROUP BY import_login
)
SELECT tree_id, tree_code, genus, batch_name
FROM trees JOIN stamps ON stored_id = tree_id ANTI JOIN latest USING (batch_name)
