SELECT created_at::DATE AS order_date, count(*) AS order_count, sum(total_amount) AS total_amount,
       min(created_at)::TIMESTAMP AS first_created_at, max(created_at)::TIMESTAMP AS last_created_at
FROM shop_orders
GROUP BY order_date
