WITH owned (table_name, row_id, order_id) AS (
    SELECT 'shop_orders', order_id, order_id FROM shop_orders
    UNION ALL SELECT 'order_items', order_item_id, order_id FROM order_items
    UNION ALL SELECT 'order_status_history', history_id, order_id FROM order_status_history
)
SELECT table_name, row_id, order_id
FROM owned JOIN shop_orders USING (order_id)
WHERE status = 'cancelled' AND created_at::DATE < DATE '2026-03-01'
