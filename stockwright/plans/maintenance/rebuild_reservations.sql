WITH wanted AS (
    SELECT product_id, warehouse_id, sum(quantity)::BIGINT AS units
    FROM shop_orders JOIN order_items USING (order_id)
    WHERE status IN ('pending', 'paid')
    GROUP BY ALL
), rebuilt AS (
    SELECT *, greatest(units, 0) AS reserved, greatest(quantity_on_hand, units, 0) AS on_hand,
           (reserved, on_hand) <> (quantity_reserved, quantity_on_hand) AS changed
    FROM inventory LEFT JOIN wanted USING (product_id, warehouse_id)
)
SELECT product_id, warehouse_id, on_hand AS quantity_on_hand, reserved AS quantity_reserved,
       on_hand - reserved AS quantity_available, changed
FROM rebuilt
