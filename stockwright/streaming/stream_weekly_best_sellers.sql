WITH weekly AS (
    SELECT date_trunc('week', created_at)::DATE AS week_start, product_id,
           sum(quantity)::BIGINT AS units_sold,
           sum(quantity * unit_price::DECIMAL(28, 2)) AS revenue
    FROM shop_orders JOIN order_items USING (order_id)
    WHERE status IN ('paid', 'shipped', 'delivered')
    GROUP BY ALL
)
SELECT week_start,
       (row_number() OVER (
           PARTITION BY week_start
           ORDER BY units_sold DESC, revenue DESC, product_id))::INT AS sales_rank,
       product_id, sku, units_sold, revenue
FROM weekly LEFT JOIN products USING (product_id)
QUALIFY sales_rank <= 10
