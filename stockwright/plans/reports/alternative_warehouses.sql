WITH needs AS (
    SELECT order_id, warehouse_id, product_id, sum(quantity) AS units,
           count(*) OVER (PARTITION BY order_id) AS product_count
    FROM shop_orders JOIN order_items USING (order_id)
    WHERE status IN ('pending', 'paid')
    GROUP BY order_id, warehouse_id, product_id
), alternatives AS (
    SELECT order_id, i.warehouse_id AS other_id
    FROM needs n JOIN inventory i USING (product_id)
    WHERE i.warehouse_id <> n.warehouse_id
      AND i.warehouse_id IN (SELECT warehouse_id FROM warehouses WHERE is_active)
      AND quantity_on_hand::BIGINT - quantity_reserved >= units
    GROUP BY order_id, i.warehouse_id
    HAVING count(*) = min(product_count)
)
SELECT order_id, warehouse_id, count(DISTINCT other_id) AS alternative_count,
       min(other_id) AS first_alternative_id
FROM needs LEFT JOIN alternatives USING (order_id)
GROUP BY ALL
