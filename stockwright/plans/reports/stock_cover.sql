WITH sold AS (
    SELECT product_id, warehouse_id, sum(quantity)::BIGINT AS units_sold
    FROM shop_orders JOIN order_items USING (order_id)
    WHERE status IN ('paid', 'shipped', 'delivered')
      AND created_at::DATE BETWEEN DATE '2026-08-27' AND DATE '2026-09-23'
    GROUP BY ALL
)
SELECT product_id, warehouse_id, units_sold,
       greatest(quantity_on_hand::BIGINT - quantity_reserved, 0) AS quantity_available,
       28 * quantity_available / units_sold AS days_of_cover,
       greatest(units_sold - quantity_available, 0) AS shortfall_units
FROM sold LEFT JOIN inventory USING (product_id, warehouse_id)
WHERE units_sold > 0
  AND product_id IN (SELECT product_id FROM products WHERE is_active)
  AND warehouse_id IN (SELECT warehouse_id FROM warehouses WHERE is_active)
