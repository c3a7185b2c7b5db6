WITH staged AS (
    SELECT row_id, sku, name, is_active, try_cast(price AS DECIMAL(12, 2)) AS amount,
           (SELECT min(category_id) FROM categories c WHERE c.name = category) AS category_id,
           CASE WHEN sku IS NULL OR name IS NULL OR category IS NULL OR price IS NULL THEN '23502'
                WHEN NOT regexp_full_match(price, '-?\d+(\.\d+)?') THEN '22P02'
                WHEN amount IS NULL THEN '22003'
                WHEN amount < 0 OR trim(name, ' ') = ''
                     OR NOT regexp_full_match(sku, '[A-Z0-9]+(-[A-Z0-9]+)*') THEN '23514'
           END AS fault
    FROM import_rows
    WHERE entity = 'product'
), winners AS (
    SELECT * FROM staged
    WHERE fault IS NULL AND category_id IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY sku)
)
SELECT p.product_id, sku, coalesce(w.category_id, p.category_id) AS category_id,
       coalesce(w.name, p.name) AS name, coalesce(w.amount, p.price) AS price,
       coalesce(w.is_active, p.is_active) AS is_active,
       if(w.category_id <> p.category_id OR w.name <> p.name OR w.amount <> p.price
          OR w.is_active <> p.is_active, 'updated', 'unchanged') AS action
FROM products p LEFT JOIN winners w USING (sku)
UNION ALL
SELECT (SELECT coalesce(max(product_id), 0) FROM products) + row_number() OVER (ORDER BY row_id),
       sku, category_id, name, amount, coalesce(is_active, true), 'inserted'
FROM winners
WHERE sku NOT IN (SELECT sku FROM products)
