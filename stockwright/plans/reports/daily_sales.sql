SELECT created_at::DATE AS sales_date, product_id,
       sum(quantity)::BIGINT AS units_sold,
       sum(quantity * unit_price::DECIMAL(28, 2)) AS revenue,
       count(DISTINCT order_id) AS order_count
FROM shop_orders JOIN order_items USING (order_id)
WHERE status IN ('paid', 'shipped', 'delivered')
GROUP BY ALL
