WITH totals AS (
    SELECT product_id,
           sum(quantity)::BIGINT AS units_sold,
           sum(quantity * unit_price::DECIMAL(28, 2)) AS revenue
    FROM shop_orders JOIN order_items USING (order_id)
    WHERE status IN ('paid', 'shipped', 'delivered')
      AND created_at::DATE BETWEEN DATE '2026-01-01' AND DATE '2026-06-30'
    GROUP BY product_id
)
SELECT (row_number() OVER (ORDER BY units_sold DESC, revenue DESC, product_id))::INT AS sales_rank,
       product_id, sku, name, units_sold, revenue
FROM totals LEFT JOIN products USING (product_id)
QUALIFY sales_rank <= 10
