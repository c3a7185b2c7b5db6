WITH sold AS (
    SELECT product_id, warehouse_id, sum(quantity) AS units_sold
    FROM shop_orders JOIN order_items USING (order_id)
    WHERE status IN ('paid', 'shipped', 'delivered')
      AND created_at::DATE BETWEEN DATE '2026-08-27' AND DATE '2026-09-23'
    GROUP BY ALL
), balances AS (
    SELECT product_id, warehouse_id,
           3 * greatest(units_sold, 0)
               - greatest(quantity_on_hand::BIGINT - quantity_reserved, 0) AS lack
    FROM sold FULL JOIN inventory USING (product_id, warehouse_id)
    WHERE product_id IN (SELECT product_id FROM products WHERE is_active)
      AND warehouse_id IN (SELECT warehouse_id FROM warehouses WHERE is_active)
), queued AS (
    SELECT *, sum(abs(lack)) OVER turn AS stop, sum(abs(lack)) OVER turn - abs(lack) AS start
    FROM balances
    WINDOW turn AS (PARTITION BY product_id, sign(lack) ORDER BY abs(lack) DESC, warehouse_id)
), supplies AS (
    SELECT product_id, warehouse_id, start, stop FROM queued WHERE lack < 0
    UNION ALL
    SELECT product_id, NULL, sum(greatest(-lack, 0)), sum(abs(lack)) FROM queued GROUP BY 1
)
SELECT n.product_id, n.warehouse_id AS to_warehouse_id,
       row_number() OVER (PARTITION BY n.product_id, n.warehouse_id ORDER BY s.start)::INT AS draw_no,
       s.warehouse_id AS from_warehouse_id,
       (least(n.stop, s.stop) - greatest(n.start, s.start))::BIGINT AS quantity
FROM queued n JOIN supplies s ON n.product_id = s.product_id AND s.start < n.stop AND n.start < s.stop
WHERE lack > 0
