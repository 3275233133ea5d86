SELECT table_name, coalesce(batch_name, '') AS batch_name, count(*) AS stored_rows,
    count(*) FILTER (action = 'I') AS inserted, count(*) FILTER (action = 'U') AS updated,
    count(DISTINCT import_login) AS logins, min(import_login) AS import_login,
    max(import_time) AS import_time
FROM stored_lineage
GROUP BY ALL
