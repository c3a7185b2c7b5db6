WITH own AS (
    SELECT row_id, entity, unnest([
        CASE WHEN entity IN ('product', 'stock') AND sku IS NULL THEN 'sku' END,
        CASE WHEN entity = 'product' AND name IS NULL THEN 'name' END,
        CASE WHEN entity = 'product' AND category IS NULL THEN 'category' END,
        CASE WHEN entity = 'product' AND price IS NULL THEN 'price' END,
        CASE WHEN entity IN ('customer', 'order') AND email IS NULL THEN 'email' END,
        CASE WHEN entity = 'customer' AND first_name IS NULL THEN 'first_name' END,
        CASE WHEN entity = 'customer' AND last_name IS NULL THEN 'last_name' END,
        CASE WHEN entity IN ('stock', 'order') AND warehouse_code IS NULL THEN 'warehouse_code' END,
        CASE WHEN entity = 'order' AND order_lines IS NULL THEN 'order_lines' END
    ]) AS column_name, 0 AS line_no
    FROM import_rows
), lines AS (
    SELECT row_id, entity, unnest(order_lines) AS line,
           generate_subscripts(order_lines, 1)::INT AS line_no
    FROM import_rows
    WHERE entity = 'order'
)
SELECT * FROM own WHERE column_name IS NOT NULL
UNION ALL SELECT row_id, entity, 'sku', line_no FROM lines WHERE line.sku IS NULL
UNION ALL SELECT row_id, entity, 'quantity', line_no FROM lines WHERE line.quantity IS NULL
