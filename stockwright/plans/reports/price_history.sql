WITH lines AS (
    SELECT product_id, created_at, order_item_id, unit_price,
           (unit_price IS DISTINCT FROM lag(unit_price) OVER (
               PARTITION BY product_id ORDER BY created_at, order_item_id))::INT AS starts
    FROM order_items JOIN shop_orders USING (order_id)
), numbered AS (
    SELECT *, (sum(starts) OVER (
               PARTITION BY product_id ORDER BY created_at, order_item_id))::BIGINT AS period_no
    FROM lines
), periods AS (
    SELECT product_id, period_no, unit_price,
           min(created_at)::TIMESTAMP AS valid_from, count(*) AS line_count
    FROM numbered
    GROUP BY ALL
)
SELECT product_id, period_no, unit_price, valid_from,
       lead(valid_from) OVER (PARTITION BY product_id ORDER BY period_no) AS valid_to,
       line_count, price::DECIMAL(38, 2) - unit_price AS change_to_current
FROM periods LEFT JOIN products USING (product_id)
