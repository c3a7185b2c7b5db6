WITH stock AS (
    SELECT product_id, count(*) AS sites,
           sum(quantity_on_hand)::BIGINT AS on_hand, sum(quantity_reserved)::BIGINT AS reserved
    FROM inventory
    GROUP BY product_id
)
SELECT product_id, sku, products.name, categories.name AS category, price, is_active,
       coalesce(sites, 0) AS warehouse_count,
       coalesce(on_hand, 0) AS quantity_on_hand,
       coalesce(reserved, 0) AS quantity_reserved,
       coalesce(on_hand - reserved, 0) AS quantity_available
FROM products LEFT JOIN categories USING (category_id) LEFT JOIN stock USING (product_id)
