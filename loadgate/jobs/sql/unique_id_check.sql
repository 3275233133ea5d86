WITH copies AS (
    SELECT upload_id, json_extract_string(to_json(t), '/' || unique_id_field) AS id, count(*) AS n
    FROM clean_trees t JOIN routes USING (upload_id)
    GROUP BY ALL
)
SELECT upload_id, if(bool_or(id IS NOT NULL AND n > 1), 'error', 'ok') AS status,
    sum(n)::BIGINT AS data_rows, sum(if(id IS NULL, 0, n))::BIGINT AS ids,
    count(id) AS distinct_ids,
    first(id ORDER BY n DESC, id) FILTER (id IS NOT NULL AND n > 1) AS worst_id,
    max(n) FILTER (id IS NOT NULL AND n > 1) AS worst_count
FROM copies
GROUP BY ALL
