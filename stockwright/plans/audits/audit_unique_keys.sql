WITH natural_keys (constraint_name, key_value, row_id) AS (
    SELECT 'categories_name_key', lower(name), category_id FROM categories
    UNION ALL SELECT 'customers_email_key', lower(email), customer_id FROM customers
    UNION ALL SELECT 'products_sku_key', sku, product_id FROM products
    UNION ALL SELECT 'warehouses_code_key', code, warehouse_id FROM warehouses
    UNION ALL SELECT 'order_items_order_product_key', order_id || ',' || product_id, order_item_id
    FROM order_items
)
SELECT constraint_name, key_value, count(*) AS row_count,
       min(row_id) AS first_id, max(row_id) AS last_id
FROM natural_keys
GROUP BY ALL
HAVING count(*) > 1
