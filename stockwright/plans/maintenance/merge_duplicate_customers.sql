WITH removed AS (
    SELECT customer_id, min(customer_id) OVER (PARTITION BY lower(email)) AS survivor_id
    FROM customers
    QUALIFY customer_id <> survivor_id
)
SELECT customer_id, survivor_id, count(order_id) AS moved_orders,
       coalesce(sum(total_amount), 0) AS moved_amount
FROM removed LEFT JOIN shop_orders USING (customer_id)
GROUP BY ALL
