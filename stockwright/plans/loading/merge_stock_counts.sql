WITH staged AS (
    SELECT row_id, coalesce(quantity, 0) AS counted,
           (SELECT min(product_id) FROM products p WHERE p.sku = r.sku) AS product_id,
           (SELECT min(warehouse_id) FROM warehouses WHERE code = warehouse_code) AS warehouse_id
    FROM import_rows r
    WHERE entity = 'stock'
), counts AS (
    SELECT product_id, warehouse_id, arg_max(counted, row_id) AS counted
    FROM staged LEFT JOIN inventory USING (product_id, warehouse_id)
    WHERE product_id IS NOT NULL AND warehouse_id IS NOT NULL
      AND counted >= greatest(quantity_reserved, 0)
    GROUP BY ALL
), combined AS (
    SELECT product_id, warehouse_id, coalesce(counted, quantity_on_hand)::BIGINT AS on_hand,
           coalesce(quantity_reserved, 0)::BIGINT AS reserved,
           CASE WHEN quantity_on_hand IS NULL THEN 'inserted'
                WHEN quantity_on_hand <> counted THEN 'updated'
                ELSE 'unchanged' END AS action
    FROM inventory FULL JOIN counts USING (product_id, warehouse_id)
)
SELECT product_id, warehouse_id, on_hand AS quantity_on_hand, reserved AS quantity_reserved,
       on_hand - reserved AS quantity_available, action
FROM combined
