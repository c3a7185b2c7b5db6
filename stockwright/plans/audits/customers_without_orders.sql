SELECT customer_id, email, created_at::TIMESTAMP AS created_at
FROM customers
WHERE customer_id NOT IN (SELECT customer_id FROM shop_orders)
