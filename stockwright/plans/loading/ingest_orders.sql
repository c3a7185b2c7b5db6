WITH staged AS (
    SELECT row_id, email, warehouse_code, order_lines, coalesce(status, 'pending') AS status,
           CASE WHEN created_at IS NULL THEN TIMESTAMP '2026-09-24'
                WHEN regexp_full_match(created_at,
                         '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d[+-](0\d|1[0-5])')
                     AND created_at NOT LIKE '0000%'
                THEN try_cast(created_at[:19] AS TIMESTAMP) - to_hours(created_at[20:]::INT)
           END AS instant,
           (SELECT min(customer_id) FROM customers c WHERE lower(c.email) = lower(r.email))
               AS customer_id,
           (SELECT min(warehouse_id) FROM warehouses WHERE code = warehouse_code) AS warehouse_id
    FROM import_rows r
    WHERE entity = 'order'
), prices AS (
    SELECT sku, arg_min(price, product_id) AS price FROM products GROUP BY sku
), sums AS (
    SELECT row_id, bool_and(line.sku IS NOT NULL AND line.quantity IS NOT NULL) AS complete,
           bool_or(price IS NULL) AS unmatched, bool_or(line.quantity < 1 OR price < 0) AS invalid,
           count(DISTINCT line.sku) < count(*) AS repeats,
           sum(line.quantity * price::DECIMAL(28, 2)) AS total
    FROM (SELECT row_id, unnest(order_lines) AS line FROM staged)
    LEFT JOIN prices ON prices.sku = line.sku
    GROUP BY row_id
), checked AS (
    SELECT *,
           CASE WHEN instant IS NULL THEN '22007'
                WHEN complete IS NOT true OR email IS NULL OR warehouse_code IS NULL THEN '23502'
                WHEN unmatched OR customer_id IS NULL OR warehouse_id IS NULL THEN '23503'
                WHEN invalid
                     OR status NOT IN ('pending', 'paid', 'shipped', 'delivered', 'cancelled')
                THEN '23514'
                WHEN repeats THEN '23505'
                WHEN total >= 10000000000 THEN '22003' END AS sqlstate
    FROM staged LEFT JOIN sums USING (row_id)
)
SELECT row_id, sqlstate,
       (SELECT coalesce(max(order_id), 0) FROM shop_orders)
           + row_number() OVER (ORDER BY instant, row_id) AS order_id,
       customer_id, warehouse_id, status, total::DECIMAL(12, 2) AS total_amount,
       instant AS created_at
FROM checked
WHERE sqlstate IS NULL
UNION ALL BY NAME
SELECT row_id, sqlstate FROM checked WHERE sqlstate IS NOT NULL
