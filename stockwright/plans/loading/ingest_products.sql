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
), checked AS (
    SELECT *, min(row_id) FILTER (fault IS NULL AND category_id IS NOT NULL)
                  OVER (PARTITION BY sku) AS first_sound,
           CASE WHEN fault IS NOT NULL THEN fault
                WHEN first_sound < row_id OR sku IN (SELECT sku FROM products) THEN '23505'
                WHEN category_id IS NULL THEN '23503' END AS sqlstate
    FROM staged
)
SELECT row_id, sqlstate,
       (SELECT coalesce(max(product_id), 0) FROM products)
           + row_number() OVER (ORDER BY row_id) AS product_id,
       category_id, amount AS price, coalesce(is_active, true) AS is_active
FROM checked
WHERE sqlstate IS NULL
UNION ALL BY NAME
SELECT row_id, sqlstate FROM checked WHERE sqlstate IS NOT NULL
