WITH lines AS (
    SELECT date_trunc('month', o.created_at)::DATE AS sales_month, warehouse_id, category_id,
           order_id, quantity, unit_price
    FROM shop_orders o JOIN order_items USING (order_id) JOIN products USING (product_id)
    WHERE status IN ('paid', 'shipped', 'delivered')
)
SELECT sales_month, warehouse_id, category_id,
       sum(quantity)::BIGINT AS units_sold,
       sum(quantity * unit_price::DECIMAL(28, 2)) AS revenue,
       count(DISTINCT order_id) AS order_count
FROM lines
GROUP BY CUBE (sales_month, warehouse_id, category_id)
HAVING count(*) > 0
