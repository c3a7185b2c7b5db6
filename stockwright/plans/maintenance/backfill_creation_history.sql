WITH earliest AS (
    SELECT order_id, first(old_status ORDER BY changed_at, history_id) AS first_status
    FROM order_status_history
    GROUP BY order_id
)
SELECT (SELECT coalesce(max(history_id), 0) FROM order_status_history)
           + row_number() OVER (ORDER BY created_at, order_id) AS history_id,
       order_id, NULL::VARCHAR AS old_status, coalesce(first_status, status) AS new_status,
       created_at::TIMESTAMP AS changed_at
FROM shop_orders LEFT JOIN earliest USING (order_id)
WHERE order_id NOT IN (SELECT order_id FROM order_status_history WHERE old_status IS NULL)
