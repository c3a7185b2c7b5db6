WITH sizes AS (
    SELECT count(order_item_id) AS line_count
    FROM shop_orders LEFT JOIN order_items USING (order_id)
    GROUP BY order_id
)
SELECT line_count, count(*) AS order_count FROM sizes GROUP BY line_count
