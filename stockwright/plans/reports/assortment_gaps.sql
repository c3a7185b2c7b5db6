WITH pairs AS (
    SELECT product_id,
           unnest((SELECT list(warehouse_id) FROM warehouses WHERE is_active)) AS warehouse_id
    FROM products
    WHERE is_active
), shelves AS (
    SELECT product_id, warehouse_id, quantity_on_hand::BIGINT - quantity_reserved AS available
    FROM pairs LEFT JOIN inventory USING (product_id, warehouse_id)
)
SELECT here.product_id, here.warehouse_id,
       if(here.available IS NULL, 'not_stocked', 'sold_out') AS gap,
       coalesce(sum(other.available), 0)::BIGINT AS available_elsewhere,
       first(other.warehouse_id ORDER BY other.available DESC, other.warehouse_id) AS best_source_id
FROM shelves here
LEFT JOIN shelves other
       ON other.product_id = here.product_id
      AND other.warehouse_id <> here.warehouse_id
      AND other.available > 0
WHERE coalesce(here.available, 0) <= 0
GROUP BY ALL
