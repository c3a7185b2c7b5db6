SELECT 'status' AS metric, status AS item, count(*) AS row_count FROM shop_orders GROUP BY status
UNION ALL SELECT 'table', 'categories', count(*) FROM categories
UNION ALL SELECT 'table', 'warehouses', count(*) FROM warehouses
UNION ALL SELECT 'table', 'products', count(*) FROM products
UNION ALL SELECT 'table', 'customers', count(*) FROM customers
UNION ALL SELECT 'table', 'inventory', count(*) FROM inventory
UNION ALL SELECT 'table', 'shop_orders', count(*) FROM shop_orders
UNION ALL SELECT 'table', 'order_items', count(*) FROM order_items
UNION ALL SELECT 'table', 'order_status_history', count(*) FROM order_status_history
