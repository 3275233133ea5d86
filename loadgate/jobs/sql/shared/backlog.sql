-- The trees of listed uploads, with their place in source order.
SELECT t.*, u.submitted_at, u.check_or_import,
    row_number() OVER (ORDER BY u.submitted_at, t.upload_id, t.row_no) AS place
FROM placed_trees t JOIN uploads u USING (upload_id)
