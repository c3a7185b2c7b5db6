WITH buyers AS (
    SELECT customer_id, count(*) AS order_count, sum(total_amount) AS revenue,
           max(created_at)::TIMESTAMP AS last_order_at, count(*) OVER () AS n
    FROM shop_orders
    WHERE status IN ('paid', 'shipped', 'delivered')
      AND customer_id IN (SELECT customer_id FROM customers)
    GROUP BY customer_id
)
SELECT customer_id, order_count, revenue, last_order_at,
       (1 + 5 * (rank() OVER (ORDER BY last_order_at) - 1) // n)::INT AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // n)::INT AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // n)::INT AS spend_score
FROM buyers
