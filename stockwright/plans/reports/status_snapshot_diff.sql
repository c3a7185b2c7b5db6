WITH earlier AS (
    SELECT DISTINCT ON (order_id) order_id, new_status AS old_status
    FROM order_status_history
    WHERE changed_at::DATE < DATE '2026-06-01'
    ORDER BY changed_at DESC, history_id DESC
), later AS (
    SELECT DISTINCT ON (order_id) order_id, new_status, changed_at
    FROM order_status_history
    WHERE changed_at::DATE < DATE '2026-07-01'
    ORDER BY changed_at DESC, history_id DESC
)
SELECT order_id, old_status, new_status, changed_at::TIMESTAMP AS changed_at
FROM later LEFT JOIN earlier USING (order_id)
WHERE old_status IS DISTINCT FROM new_status
