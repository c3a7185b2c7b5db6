SELECT order_id, row_number() OVER (ORDER BY order_id) AS history_id, NULL::VARCHAR AS old_status,
       status AS new_status, created_at::TIMESTAMP AS changed_at
FROM shop_orders
