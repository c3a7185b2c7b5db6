SELECT customer_id,
       (row_number() OVER (
           PARTITION BY customer_id ORDER BY created_at DESC, order_id DESC))::INT AS order_rank,
       order_id, status, total_amount, created_at::TIMESTAMP AS created_at,
       count(*) OVER (PARTITION BY customer_id) AS customer_order_count
FROM shop_orders
QUALIFY order_rank <= 20
