WITH orphans (constraint_name, missing_id) AS (
    SELECT 'products_category_id_fkey', category_id
    FROM products ANTI JOIN categories USING (category_id)
    UNION ALL SELECT 'inventory_product_id_fkey', product_id
    FROM inventory ANTI JOIN products USING (product_id)
    UNION ALL SELECT 'inventory_warehouse_id_fkey', warehouse_id
    FROM inventory ANTI JOIN warehouses USING (warehouse_id)
    UNION ALL SELECT 'orders_customer_id_fkey', customer_id
    FROM shop_orders ANTI JOIN customers USING (customer_id)
    UNION ALL SELECT 'orders_warehouse_id_fkey', warehouse_id
    FROM shop_orders ANTI JOIN warehouses USING (warehouse_id)
    UNION ALL SELECT 'order_items_order_id_fkey', order_id
    FROM order_items ANTI JOIN shop_orders USING (order_id)
    UNION ALL SELECT 'order_items_product_id_fkey', product_id
    FROM order_items ANTI JOIN products USING (product_id)
    UNION ALL SELECT 'order_status_history_order_id_fkey', order_id
    FROM order_status_history ANTI JOIN shop_orders USING (order_id)
)
SELECT constraint_name, missing_id, count(*) AS row_count FROM orphans GROUP BY ALL
