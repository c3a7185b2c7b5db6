WITH lookups AS (
    SELECT DISTINCT request_id, product_id, warehouse_id FROM stock_requests WHERE kind = 'check'
), answers AS (
    SELECT request_id,
           CASE WHEN l.product_id IS NULL OR l.warehouse_id IS NULL
                THEN ['22023', 'product id and warehouse id must not be NULL']
                WHEN sku IS NULL
                THEN ['P0002', format('product {} does not exist', l.product_id)]
                WHEN code IS NULL
                THEN ['P0002', format('warehouse {} does not exist', l.warehouse_id)] END AS fault,
           CASE WHEN fault IS NULL THEN coalesce(quantity_on_hand, 0)::BIGINT END AS on_hand,
           CASE WHEN fault IS NULL THEN coalesce(quantity_reserved, 0)::BIGINT END AS reserved
    FROM lookups l
    LEFT JOIN products USING (product_id)
    LEFT JOIN warehouses USING (warehouse_id)
    LEFT JOIN inventory USING (product_id, warehouse_id)
)
SELECT request_id, fault[1] AS sqlstate, fault[2] AS message, on_hand AS quantity_on_hand,
       reserved AS quantity_reserved, on_hand - reserved AS quantity_available
FROM answers
