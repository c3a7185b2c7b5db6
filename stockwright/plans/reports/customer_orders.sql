WITH units AS (SELECT order_id, sum(quantity)::BIGINT AS units FROM order_items GROUP BY order_id)
SELECT customer_id,
       row_number() OVER (
           PARTITION BY customer_id ORDER BY created_at DESC, order_id DESC) AS order_rank,
       order_id, status, total_amount, coalesce(units, 0) AS item_count,
       created_at::TIMESTAMP AS created_at
FROM shop_orders LEFT JOIN units USING (order_id)
WHERE customer_id IN (SELECT customer_id FROM customers)
