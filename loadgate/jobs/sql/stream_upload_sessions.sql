WITH gaps AS (
    SELECT *,
        submitted_at - lag(submitted_at) OVER (PARTITION BY user_login ORDER BY submitted_at) AS gap
    FROM uploads
    WHERE user_login <> ''
), numbered AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 30 MINUTE)
        OVER (PARTITION BY user_login ORDER BY submitted_at) AS session_no
    FROM gaps
)
SELECT user_login, min(submitted_at) AS first_at, max(submitted_at) AS last_at,
    count(*) FILTER (check_or_import IS DISTINCT FROM 'import') AS checks,
    count(*) FILTER (check_or_import = 'import') AS imports
FROM numbered
GROUP BY user_login, session_no
