WITH moving AS (
    SELECT DISTINCT product_id, warehouse_id, true AS sold_lately
    FROM shop_orders JOIN order_items USING (order_id)
    WHERE status IN ('paid', 'shipped', 'delivered') AND created_at::DATE >= DATE '2026-03-28'
)
SELECT warehouse_id, category_id, count(*) AS product_count,
       sum(quantity_on_hand * price::DECIMAL(28, 2)) AS on_hand_value,
       sum(quantity_reserved * price::DECIMAL(28, 2)) AS reserved_value,
       sum(if(sold_lately, 0, quantity_on_hand) * price::DECIMAL(28, 2)) AS idle_value
FROM inventory JOIN products USING (product_id) LEFT JOIN moving USING (product_id, warehouse_id)
GROUP BY ALL
