SELECT order_id, status, last(new_status ORDER BY changed_at, history_id) AS last_status,
       count(history_id) FILTER (old_status IS NULL) AS creation_rows,
       count(*) FILTER (old_status IS NULL AND changed_at = created_at) AS timely_creation_rows
FROM shop_orders LEFT JOIN order_status_history USING (order_id)
GROUP BY order_id, status
HAVING creation_rows <> 1 OR timely_creation_rows <> 1 OR last_status IS DISTINCT FROM status
