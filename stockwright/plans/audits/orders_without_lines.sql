SELECT order_id, customer_id, status, total_amount, created_at::TIMESTAMP AS created_at
FROM shop_orders ANTI JOIN order_items USING (order_id)
