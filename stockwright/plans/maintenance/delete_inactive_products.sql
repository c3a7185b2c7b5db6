WITH checked AS (
    SELECT product_id, sku,
           CASE WHEN product_id IN (SELECT product_id FROM inventory)
                THEN 'inventory_product_id_fkey'
                WHEN product_id IN (SELECT product_id FROM order_items)
                THEN 'order_items_product_id_fkey' END AS constraint_name
    FROM products
    WHERE NOT is_active
)
SELECT product_id, sku, if(constraint_name IS NULL, NULL, '23001') AS sqlstate, constraint_name
FROM checked
