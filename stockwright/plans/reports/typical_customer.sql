WITH counts AS (SELECT customer_id, count(*) AS order_count FROM shop_orders GROUP BY customer_id)
SELECT customer_id, order_count, count(*) OVER () AS customer_count
FROM counts
QUALIFY row_number() OVER (ORDER BY order_count, customer_id) = customer_count // 2 + 1
