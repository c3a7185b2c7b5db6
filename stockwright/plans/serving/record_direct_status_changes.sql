WITH edits AS (
    SELECT request_id, order_id, new_status, requested_at,
           lag(new_status, 1, status) OVER (PARTITION BY order_id ORDER BY request_id) AS old_status
    FROM (SELECT DISTINCT * FROM status_requests) JOIN shop_orders USING (order_id)
    WHERE new_status IN ('pending', 'paid', 'shipped', 'delivered', 'cancelled')
)
SELECT request_id,
       (SELECT coalesce(max(history_id), 0) FROM order_status_history)
           + row_number() OVER (ORDER BY request_id) AS history_id,
       order_id, old_status, new_status, requested_at::TIMESTAMP AS changed_at
FROM edits
WHERE old_status <> new_status
