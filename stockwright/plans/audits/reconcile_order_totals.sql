SELECT order_id, total_amount, sum(quantity * unit_price::DECIMAL(28, 2)) AS computed_total,
       total_amount - computed_total AS difference, count(*) AS line_count
FROM shop_orders JOIN order_items USING (order_id)
GROUP BY order_id, total_amount
HAVING difference <> 0
