WITH parents (table_name, row_id) AS (
    SELECT 'categories', category_id FROM categories
    UNION ALL SELECT 'products', product_id FROM products
    UNION ALL SELECT 'warehouses', warehouse_id FROM warehouses
    UNION ALL SELECT 'customers', customer_id FROM customers
), blockers (table_name, row_id, blocker) AS (
    SELECT 'categories', category_id, 'products' FROM products
    UNION ALL SELECT 'products', product_id, 'inventory' FROM inventory
    UNION ALL SELECT 'products', product_id, 'order_items' FROM order_items
    UNION ALL SELECT 'warehouses', warehouse_id, 'inventory' FROM inventory
    UNION ALL SELECT 'warehouses', warehouse_id, 'shop_orders' FROM shop_orders
    UNION ALL SELECT 'customers', customer_id, 'shop_orders' FROM shop_orders
)
SELECT table_name, row_id, count(blocker) AS blocking_rows,
       string_agg(DISTINCT blocker, ',' ORDER BY blocker) AS blocked_by,
       CASE WHEN blocking_rows > 0 THEN '23001' END AS sqlstate
FROM parents LEFT JOIN blockers USING (table_name, row_id)
GROUP BY table_name, row_id
