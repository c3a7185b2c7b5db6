WITH monthly AS (
    SELECT date_trunc('month', o.created_at)::DATE AS sales_month, category_id, product_id,
           sum(quantity)::BIGINT AS units_sold,
           sum(quantity * unit_price::DECIMAL(28, 2)) AS revenue
    FROM shop_orders o JOIN order_items USING (order_id) JOIN products USING (product_id)
    WHERE status IN ('paid', 'shipped', 'delivered')
    GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER (
               PARTITION BY sales_month, category_id
               ORDER BY units_sold DESC, revenue DESC, product_id) AS sales_rank
    FROM monthly
)
SELECT r.sales_month, r.category_id, r.sales_rank, r.product_id, r.units_sold, r.revenue,
       earlier.sales_rank AS previous_rank
FROM ranked r
LEFT JOIN ranked earlier
       ON earlier.product_id = r.product_id
      AND (earlier.sales_month + INTERVAL 1 MONTH)::DATE = r.sales_month
WHERE r.sales_rank <= 10
