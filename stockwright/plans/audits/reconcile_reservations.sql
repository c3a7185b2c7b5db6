WITH sides AS (
    SELECT product_id, warehouse_id, quantity_reserved AS reserved, 0 AS wanted FROM inventory
    UNION ALL
    SELECT product_id, warehouse_id, NULL, quantity
    FROM shop_orders JOIN order_items USING (order_id)
    WHERE status IN ('pending', 'paid')
)
SELECT product_id, warehouse_id, sum(reserved)::BIGINT AS quantity_reserved,
       sum(wanted)::BIGINT AS open_quantity,
       CASE WHEN quantity_reserved IS NULL THEN 'no_inventory_row'
            WHEN quantity_reserved > open_quantity THEN 'over_reserved'
            ELSE 'under_reserved' END AS problem
FROM sides
GROUP BY product_id, warehouse_id
HAVING quantity_reserved IS DISTINCT FROM open_quantity
