SELECT order_id, new_status AS status, changed_at::TIMESTAMP AS changed_at, history_id,
       count(*) OVER (PARTITION BY order_id) AS history_rows
FROM order_status_history
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, history_id DESC) = 1
